"""Conversations rebuilt from small made-up messages."""

from quarry.llm import quoted_replies
from quarry.llm.quoted_replies import conversations

MESSAGES = [
    (1, "Hello all"), (2, "Hello  ALL"),
    (3, "Hi!\nOn Monday, Ann wrote:\n> hello all"),          # answers the latest equal text before it
    (4, "> Hi!\n> > Hello all\nFine"), (5, "> Hi!\nWho?"),
    (6, "> never said\nAlone"), (7, None), (8, " "), (9, ">\nblank quote"), (None, "> Hi!\nno id"),
    (10, ">> Hi!\n> Fine\nDeep\n>> Hello all"), (10, ">> Hi!\n> Fine\nDeep\n>> Hello all"),
]
PLACES = {1: (1, 0, None), 2: (2, 0, None), 3: (2, 1, 2), 4: (2, 2, 3), 5: (2, 2, 3), 6: (6, 0, None), 7: (7, 0, None),
          8: (8, 0, None), 9: (9, 0, None), None: (None, 0, None), 10: (2, 3, 4)}


def test_small_messages(spark, monkeypatch):
    for block in (1 << 16, 2):  # also with a text's messages spread over several blocks
        monkeypatch.setattr(quoted_replies, "BLOCK", block)
        messages = spark.createDataFrame([(i, t, "x") for i, t in MESSAGES], "message_id long, text string, depth string")
        rows = conversations(messages).collect()
        assert len(rows) == len(MESSAGES)
        assert {r.message_id: (r.conversation_id, r.depth, r.parent_id) for r in rows} == PLACES
        assert [r.text for r in rows if r.message_id in (3, 10, 7)] == ["Hi!", "Deep", "Deep", ""]
    assert conversations(messages.limit(0)).count() == 0
