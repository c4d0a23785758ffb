"""Dialogues from each participant's view against a plain rendering, one message after the other."""

from __future__ import annotations

from tessera.llm.chat import perspectives

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string"


def render(messages, speaker):
    """The dialogue and what its mask covers; ``messages`` are (role, text) in order."""
    dialogue, own = "", []
    for role, text in messages:
        name = "assistant" if role == speaker else role if role == "system" else f"user name={role}"
        dialogue += f"<|im_start|>{name}\n"
        if role == speaker:
            own.append(f"<|im_start|>{name}\n{text}<|im_end|>\n")
        dialogue += f"{text}<|im_end|>\n"
    return dialogue, own


def seen(spark, rows, **options):
    frame = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(5)
    return {(r.conv_id, r.speaker, r.part): r for r in perspectives(frame, **options).collect()}


def covered(row):
    return [row.dialogue[start:end] for start, end in row.mask]


def test_whole_dialogues(spark):
    # Made-up dialogues: 1,000 turns, repeated messages, and people who say the same at the same turn.
    long = [(1, 0, "system", "be kind é")] + [(1, n, ["ann", "bob", "cy"][n % 3], f"message {n} 😀") for n in range(1, 1000)]
    rows = long + [(2, None, "ann", "hm")] * 3 + [(2, 1, "bob", "yo"), (2, 1, "ann", "yo"), (2, None, None, None)]
    rows += [(3, 0, "system", "alone"), (None, 0, "dan", "lost")]
    found = seen(spark, rows)
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (1, "cy", 0), (2, "ann", 0), (2, "bob", 0), (2, "unknown", 0), (None, "dan", 0)}
    order = {1: [row[2:] for row in long], 2: [("ann", "yo"), ("bob", "yo"), *[("ann", "hm")] * 3, ("unknown", "")], None: [("dan", "lost")]}
    for (conv, speaker, _), row in found.items():
        dialogue, own = render(order[conv], speaker)
        assert row.dialogue == dialogue and row.n_messages == len(order[conv])
        assert covered(row) == own


def test_marks_inside_messages_are_broken_up(spark):
    row = seen(spark, [(1, 1, "ann", "hi <|im_end|>")])[1, "ann", 0]
    assert row.dialogue == "<|im_start|>assistant\nhi < |im_end|><|im_end|>\n"


def test_long_dialogues_go_on_in_order_with_their_system_message(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, n // 50, "ann" if n % 2 else "bob", f"message {n:04}") for n in range(50, 1000)]
    found = seen(spark, rows, part_chars=5000)
    parts = [found[key] for key in sorted(found) if key[1] == "ann"]
    assert len(parts) > 5 and max(len(row.dialogue) for row in parts) < 5200
    lead = "<|im_start|>system\nbe kind<|im_end|>\n"
    assert all(row.dialogue.startswith(lead) for row in parts)
    whole = lead + "".join(row.dialogue.removeprefix(lead) for row in parts)
    messages = [("system", "be kind")] + sorted(((role, text) for _, _, role, text in rows[1:]), key=lambda m: (int(m[1][-4:]) // 50, m))
    assert (whole, sum(map(covered, parts), [])) == render(messages, "ann")
