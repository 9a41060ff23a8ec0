"""Which message a reply answers when it quotes parts of it, or text that several messages share.  All messages are made up for the test."""

from __future__ import annotations

from curato.llm.quotes import conversations


def parents(spark, texts: dict[int, str]) -> dict[int, int]:
    messages = spark.createDataFrame(list(texts.items()), "message_id long, text string")
    return {r.message_id: r.parent_id for r in conversations(messages).collect() if r.parent_id is not None}


def test_parts_of_messages(spark):
    long = "Hi all,\n\nthe heating in the hall is broken again.\nWe called the plumber on Friday.\n\nCan somebody open the door for him?\n\nThis mail is meant for members of the club only."
    assert parents(spark, {
        1: long,
        2: "Hi all,\n\nthe summer party starts at noon.\n\nThis mail is meant for members of the club only.",
        3: "I can.\n\n> Can somebody open the\n> door for him?",
        4: "Good.\n> We called the plumber on Friday.",
        5: "> the summer party starts at noon.\nFine.\n> Can somebody open the door for him?\nNo.\n> Hi all,",
        6: "Who is that?\n> Hi all,\n>\n> words that nobody here has written",
        7: "Great!\n> Hi all,\n>\n> the summer party starts at noon.\n>\n> This mail is meant for members of the club only.",
    }) == {3: 1, 4: 1, 5: 1, 7: 2}


def test_short_lines_of_one_message_name_it(spark):
    assert parents(spark, {
        1: "Hello,\n\nthe plan for today:\nTea at 4?\nThen a walk.", 2: "Hello,\n\nwho has my hat?",
        3: "Yes!\n> Tea at 4?", 4: "Not me.\n> my hat", 5: "Hello!\n> Hello,",
    }) == {3: 1}


def test_copies_are_told_apart_by_what_they_quote(spark):
    assert parents(spark, {
        1: "Where is the ladder?", 2: "Who has the drill?\n\nI need it on Sunday.",
        3: "Thanks\n> Where is the ladder?", 4: "Thanks\n> Who has the drill?\n>\n> I need it on Sunday.",
        5: "Welcome\n> Thanks\n>> Where is the ladder?", 6: "Welcome\n> Thanks\n>> I need it on Sunday.",
        7: "Bye\n> Welcome\n>> Thanks\n>>> I need it on Sunday.", 8: "What for?\n> Thanks",
    }) == {3: 1, 4: 2, 5: 3, 6: 4, 7: 6, 8: 3}
