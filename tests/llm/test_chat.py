import random
import re

import pyarrow as pa

from tests.llm.corpus import write
from tests.support import assert_rows
from tradeloom.llm.chat import ChatTemplate, format_conversations
from tradeloom.llm.jobs import chat_transcripts

# All chat turns in this module are synthetic test data.
TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
BRACKET_TEMPLATE = ChatTemplate("[", ":", "]")


def test_drops_duplicate_and_prefix_conversations(scattered, frame):
    rng = random.Random(1)
    choices = [("user", "hi"), ("user", "h"), ("assistant", "hi")]
    logs = {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 5)))
        for conv_id in range(120)
    }
    logs[500] = tuple(rng.choices(choices, k=150))
    logs[501], logs[502] = logs[500][:149], logs[500]
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, log in logs.items()
        for i, turn in enumerate(log)
    ]
    rng.shuffle(rows)

    expected = []
    for log in set(logs.values()):
        if not any(other[: len(log)] == log != other for other in logs.values()):
            conv_ids = [conv_id for conv_id in logs if logs[conv_id] == log]
            for part, start in enumerate(range(0, len(log), 4)):
                text = "".join(
                    f"[{role}:{text}]" for role, text in log[start : start + 4]
                )
                expected.append((min(conv_ids), part, len(log), len(conv_ids), text))
    result = format_conversations(
        frame(rows, TURN_SCHEMA), BRACKET_TEMPLATE, turns_per_part=4
    )
    assert_rows(result.drop("trained_spans"), expected)
    for row in result.collect():
        assistant_matches = re.finditer(r"(?<=\[assistant:)hi]", row.text)
        assert list(map(tuple, row.trained_spans)) == [
            match.span() for match in assistant_matches
        ]


def test_handles_edge_case_turns(frame):
    long_text = "word " * 300_000
    rows = [
        *[(1, 0, "user", "again")] * 3,
        (2, None, "user", "last"),
        (2, 7, None, None),
        (3, 0, "user", long_text),
        (None, 0, "user", "lost"),
        *[(conv_id, 0, "user", text) for conv_id in (4, 5) for text in ("one", "two")],
        (6, 0, "a:1", "b"),
        (7, 0, "a", "1:b"),
    ]
    rows_by_id = {
        row.conv_id: row
        for row in format_conversations(
            frame(rows, TURN_SCHEMA), BRACKET_TEMPLATE
        ).collect()
    }
    assert sorted(rows_by_id) == [1, 2, 3, 4, 6, 7]
    assert rows_by_id[1].text == "[user:again]"
    assert rows_by_id[2].text == "[unknown:][user:last]"
    assert rows_by_id[3].text == f"[user:{long_text}]"
    assert rows_by_id[4].text in ("[user:one][user:two]", "[user:two][user:one]")
    assert rows_by_id[4].n_copies == 2


def test_empty_input_runs_without_python_udfs(spark, tmp_path):
    result = chat_transcripts(spark, write(tmp_path, "conversations", [], TURN_SCHEMA))
    assert result.count() == 0
    assert "Python" not in result._jdf.queryExecution().toString()
