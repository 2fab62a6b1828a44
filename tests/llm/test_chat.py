"""Rendered conversations against a plain comparison of every conversation with every other."""

import random
from collections import Counter, defaultdict

from tidepool.llm import chat


def plain_transcripts(turns):
    conversations = defaultdict(dict)
    for conv_id, turn, role, text in turns:
        conversations[conv_id if conv_id is not None else (turn, role, text)][turn] = (role, text)
    said = {key: [c[turn] for turn in sorted(c)] for key, c in conversations.items()}
    # Numbered conversations first, by number; turns without one after them.
    first = {}
    for key in sorted(said, key=lambda k: (isinstance(k, tuple), str(k) if isinstance(k, tuple) else k)):
        first.setdefault(str(said[key]), key)
    found = Counter()
    for key in first.values():
        if not any(len(other) > len(said[key]) and other[:len(said[key])] == said[key] for other in said.values()):
            text = "".join(f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in said[key])
            found[None if isinstance(key, tuple) else key, len(said[key]), text] += 1
    return found


def test_every_conversation_against_all_others(spark):
    # Conversations made up for the test, from few words so that many begin alike. Some turns have no number.
    draw = random.Random(5)
    turns = []
    for conv_id in range(400):
        for turn in range(draw.randint(1, 5)):
            number = None if draw.random() < 0.05 else conv_id
            role, text = draw.choice(["user", "user", "assistant", None]), draw.choice(["a", "b", "", None])
            turns.append((number, turn, role, text))
    turns += turns[::7]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    assert Counter(map(tuple, chat.format_chats(df).collect())) == plain_transcripts(turns)
