"""Small invented documents with odd rows, shared by the tests."""

import random

WORDS = ["ash", "birch", "cedar", "elm", "fir", "gum", "hazel", "ivy", "juniper", "kauri", "larch", "maple", "oak"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def odd_documents(seed=1, count=60, max_words=60):
    """Random word texts with copies, near copies, odd white space, nulls, repeated rows and repeated ids."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.randrange(1, max_words)))
             for _ in range(count)]
    for _ in range(count // 2):
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [rng.choice(texts).replace(" ", rng.choice([" ", "  ", "\t", "\n \r"])) for _ in range(count // 2)]
    texts += ["", None, " ", "\n\t ", "é ü", "one", "x" * 5000, " edge ", None, ""]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (rows[1][0], "another text under a used id"), (None, texts[5]), (None, texts[5]),
             (None, "only here")]
    return [(i, t, "en", "s", None) for i, t in rows]
