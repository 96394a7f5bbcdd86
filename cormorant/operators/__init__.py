"""Composable DataFrame operators, grouped by kind of work."""
