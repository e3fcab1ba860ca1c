"""Judge replies: prose, fences, quoted numbers, ranges, two objects, no braces."""

from __future__ import annotations

from portolan.functions.judge import parse_judge_reply


def test_parse_cases():
    # Made-up judge replies.
    assert parse_judge_reply('Sure! {"relevance": 4, "correctness": 5, "rationale": "ok"} done') == (4, 5, "ok")
    assert parse_judge_reply('```json\n{"relevance": 3, "correctness": 2, "rationale": "x"}\n```') == (3, 2, "x")
    assert parse_judge_reply('{"relevance": "4", "correctness": 9, "rationale": 1}') == (None, None, None)
    assert parse_judge_reply('{"relevance": 4.0, "correctness": true, "rationale": "r"}') == (None, None, "r")
    assert parse_judge_reply('{"relevance": 1, "correctness": 1, "rationale": "a"} {"relevance": 5}') == (1, 1, "a")
    assert parse_judge_reply('{"relevance": 2, "rationale": {"nested": "}"}}') == (None, None, None)
    assert parse_judge_reply("no braces at all " * 10) == (None, None, ("no braces at all " * 10)[:100])
    assert parse_judge_reply('{"relevance": 4, "correctness": 5') == (None, None, '{"relevance": 4, "correctness": 5')
    assert parse_judge_reply(None) == (None, None, None)


def test_replies_that_no_text_or_stack_can_hold():
    """Made-up replies: half a character as an escape, and very deep nesting."""
    from portolan.functions.judge import parse_judge_reply

    half = parse_judge_reply('{"relevance": 4, "correctness": 5, "rationale": "a\\ud800b"}')
    assert half[:2] == (4, 5) and half[2].encode()
    deep = '{"relevance": ' + "[" * 100_000 + "]" * 100_000 + "}"
    assert parse_judge_reply(deep) == (None, None, None)
