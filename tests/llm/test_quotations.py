from cormorant.llm.quotations import link_quotations, reply_order


def test_replies_find_their_originals(spark):
    # Invented mail for this test.
    rows = [
        (1, "Shall we meet\nat noon?"), (2, "Yes.\n\nOn Monday, Ann wrote:\n> Shall we meet at\n> noon?"),
        (3, "Good.\n> Yes.\n>> shall we  meet at noon?"), (4, "Yes.\n> Is it raining?"), (5, "Is it raining?"),
        (6, "Take a coat.\n> Yes.\n> > Is it raining?"), (7, "Late answer\n> Shall we meet at noon?\nwith more below"),
        (8, "> only a quote"), (9, None), (10, ""), (None, "No id\n> Good."), (12, "> Shall we meet at noon?\nMe too"),
        (12, "> Shall we meet at noon?\nMe too")]
    messages = spark.createDataFrame(rows, "message_id bigint, text string").selectExpr("*", "1 AS depth", "2 AS top")
    got = [tuple(r) for r in link_quotations(messages).where("message_id IS NOT NULL").orderBy(*reply_order()).collect()]
    assert got == [
        (1, 0, 1, None, "Shall we meet\nat noon?"), (1, 1, 2, 1, "Yes."), (1, 1, 7, 1, "Late answer\nwith more below"),
        (1, 1, 12, 1, "Me too"), (1, 1, 12, 1, "Me too"), (1, 2, 3, 2, "Good."), (4, 0, 4, None, "Yes."),
        (4, 1, 6, 4, "Take a coat."), (5, 0, 5, None, "Is it raining?"), (8, 0, 8, None, ""), (9, 0, 9, None, ""),
        (10, 0, 10, None, "")]
    assert link_quotations(messages.where("message_id IS NULL")).first().text == "No id"
    assert link_quotations(messages.limit(0)).count() == 0


def test_long_chain(spark):
    rows = [(0, "message 0")] + [(i, f"message {i}\n> message {i - 1}") for i in range(1, 40)]
    got = link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert {(r.conversation_id, r.message_id, r.depth) for r in got} == {(0, i, i) for i in range(40)}


def originals(spark, rows):
    return {r.message_id: r.reply_to for r in link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}


def test_quoted_introductions_do_not_count(spark):
    # Invented mail for this test.
    rows = [(1, "Lunch?"), (2, "Sure.\n\nOn Monday, Ann wrote:\n> Lunch?"),
            (3, "Fine.\nOn Monday, Bob wrote:\n> Sure.\n>\n> On Monday, Ann wrote:\n> > Lunch?")]
    assert originals(spark, rows) == {1: None, 2: 1, 3: 2}


def test_equal_texts_are_told_apart(spark):
    # Invented mail for this test: threads that open alike.
    rows = [(1, "Hello"), (2, "Hi Ann\n> Hello"), (3, "Hello"), (4, "Hi Bob\n> Hello"), (5, "Thanks\n> Hi Ann\n>> Hello"),
            (6, "Hello"), (7, "Yes\n> A question"), (8, "Yes\n> Hello"), (9, "A question"), (10, "Yes\n> A question"),
            (11, "Good\n> Yes\n>> Hello"), (12, "Good\n> Yes\n>> A question")]
    assert originals(spark, rows) == {1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: None, 7: None, 8: 6, 9: None, 10: 9, 11: 8, 12: 10}


def test_cut_and_interleaved_quotations(spark):
    # Invented mail for this test.
    rows = [(1, "First point\nin two lines.\n\nSecond point.\n\nRegards"), (2, "Another mail.\n\nRegards"),
            (3, "Only this\n> Second point."), (4, "> First point in\n> two lines.\nNo.\n\n> Regards\nSee you"),
            (5, "Deep\n> This mail is missing\n>> Another mail.\n>>\n>> Regards"),
            (7, "Lost mail\n> This mail is missing too\n>\n> So much for it\n>\n> Regards\n>> First point in two lines."), (6, "Sure\n> No.\n>\n> See you")]
    assert originals(spark, rows) == {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: 4, 7: 1}


def test_very_deep_and_very_long_quotations(spark):
    # Invented mail for this test; the second pattern is for introductions in German.
    rows = [(1, "Lunch?"), (2, "Sure.\n> Lunch?\n" + ">" * 100_000 + " too deep"), (3, "Gern.\nAm Montag schrieb Ann:\n> Sure."),
            (4, " >" * 60_000), (5, "x " * 200_000 + "\n> Lunch?")]
    assert originals(spark, rows) == {1: None, 2: 1, 3: 2, 4: None, 5: 1}
    rows = [(1, "Mittag?"), (2, "Ja.\n> Mittag?"), (3, "Gut.\nAm Montag schrieb Bob:\n> Ja.\n> Am Montag schrieb Ann:\n>> Mittag?")]
    messages = spark.createDataFrame(rows, "message_id bigint, text string")
    got = link_quotations(messages, attribution="^Am .{1,200} schrieb .{1,200}:$")
    assert {r.message_id: (r.reply_to, r.text) for r in got.collect()} == {1: (None, "Mittag?"), 2: (1, "Ja."), 3: (2, "Gut.")}
