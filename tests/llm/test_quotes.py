"""Conversations are rebuilt from quotes. All messages are made up for the tests."""

from __future__ import annotations

from gridwx.llm.quotes import link_quotes


def test_links_and_order(spark):
    rows = [
        (1, "Shall we meet?"),
        (2, "Yes, at noon.\n\n> Shall we  meet?"),
        (3, "Fine\r\n> Yes, at noon.\n>> shall we meet?"),
        (4, "> Yes, at noon.\n> > Shall we meet?\nToo early for me\n"),
        (10, "Shall we meet?"),
        (11, "No.\n> Shall we meet?"),
        (12, "Pity\n> No."),  # the older quotes are cut off
        (20, "Who said that?\n> Nobody at all"),
        (21, None), (22, ""), (23, "> Shall we meet?"), (None, "Pity"), (24, "a\n> "),
        (1 << 40, "Late\n> Too early for me\n>> Yes, at noon.\n>>> Shall we meet?"),
    ]
    found = {r.message_id: (r.reply_to, r.conversation_id, r.depth, r.text) for r in link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {
        1: (None, 1, 0, "Shall we meet?"),
        2: (1, 1, 1, "Yes, at noon."),
        3: (2, 1, 2, "Fine"),
        4: (2, 1, 2, "Too early for me"),
        10: (None, 10, 0, "Shall we meet?"),
        11: (10, 10, 1, "No."),
        12: (11, 10, 2, "Pity"),
        20: (None, 20, 0, "Who said that?"),
        21: (None, 21, 0, ""),
        22: (None, 22, 0, ""),
        23: (10, 10, 1, ""),
        24: (None, 24, 0, "a"),
        None: (None, None, 0, "Pity"),
        1 << 40: (4, 1, 3, "Late"),
    }


def test_empty_and_repeated(spark):
    assert link_quotes(spark.createDataFrame([], "message_id long, text string")).count() == 0
    rows = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (2, "c\n> a b", 5)], "message_id long, text string, depth int")
    assert sorted(tuple(r) for r in link_quotes(rows).select("message_id", "conversation_id", "depth").collect()) == [(1, 1, 0), (1, 1, 0), (2, 1, 1)]


def test_partial_quotes(spark):
    long = "The train leaves\nat nine. Bring the maps.\n\nWho has the keys?\n\n- bread\n- cheese\n- apples"
    rows = [
        (1, long),
        (2, "Who has the keys?\n\nI lost mine."),
        (3, "I do.\n> Who has the keys?\n>\n> - bread\n> - cheese"),  # the later message 2 shares one piece only
        (4, "> The train leaves at nine.\nToo early.\n> - apples\nNo, pears."),
        (5, "Why?\n> Too early."),
        (6, "> Bring the boats.\nWhich?"),
    ]
    found = {r.message_id: (r.reply_to, r.conversation_id, r.depth) for r in link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (None, 1, 0), 2: (None, 2, 0), 3: (1, 1, 1), 4: (1, 1, 1), 5: (4, 1, 2), 6: (None, 6, 0)}
