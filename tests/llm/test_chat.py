"""Round-trip tests for chat formatting and parsing. All conversation turns are synthetic."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from gustline.llm import queries
from gustline.llm.chat import ChatTemplate
from tests.llm.corpus import collect_row_counts, table, with_conflicting_columns

CUSTOM_TEMPLATE = ChatTemplate("[[start]]", "|\n", "<end>", {"assistant": "Bot"})


def create_turns_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        table(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def expected_audit(rows: list[tuple]) -> Counter:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audit = Counter()
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        audit[
            conv_id,
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        ] = 1
    return audit


def run_chat_audit(turns_df, template=ChatTemplate()) -> Counter:
    return collect_row_counts(
        queries.chat_audit(turns_df, template),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )


def test_corpus_conversations_round_trip(spark, medium_dir):
    turns_df = queries.read_corpus_table(spark, medium_dir, "conversations")
    assert run_chat_audit(turns_df) == expected_audit(turns_df.collect())


def test_only_conflicting_turns_are_escaped(spark):
    rows = [
        (1, 2, "assistant", r"\### User: </turn>"),
        (1, 0, "user", "# a: <b> 😀"),
        (1, 1, "tool", "C:\\"),
    ]
    (formatted,) = ChatTemplate().format(create_turns_df(spark, rows)).collect()
    assert formatted.text.splitlines() == [
        "### User: # a: <b> 😀</turn>",
        r"### tool: C:\\</turn>",
        r"### Assistant: \\#\## User: <\/turn></turn>",
    ]
    assert [formatted.text[span.start : span.end] for span in formatted.loss_mask] == [
        r"\\#\## User: <\/turn>"
    ]
    assert formatted.escaped_turns == 2


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_texts_and_roles_containing_markers_round_trip(spark, template):
    rng = Random(5)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *"".join(markers),
        "\\",
        "\\\\",
        "$1",
        "User",
        "Bot",
        "assistant",
        "😀",
        "\r",
        "\u2028",
    ]

    def make_random_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    rows = [
        (
            n // 5,
            n % 5,
            rng.choice(["user", "assistant", make_random_text(2)]),
            make_random_text(8),
        )
        for n in range(1500)
    ]
    assert run_chat_audit(create_turns_df(spark, rows), template) == expected_audit(
        rows
    )
    for row in template.format(create_turns_df(spark, rows)).collect():
        assert (
            row.text.count(template.opening.strip())
            == row.text.count(template.closing.strip())
            == 5
        )


def test_nulls_ties_duplicates_and_long_inputs_round_trip(spark):
    rows = [
        (None, 0, "user", "a"),
        (None, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "assistant", "c"),
    ]
    rows += [
        (1, 0, "assistant", "c"),
        (1, -1, "assistant", ""),
        (2, 0, "assistant", "é😀\\### " * 100_000),
    ]
    rows += [
        (3, turn, ("user", "assistant")[turn % 2], f"😀 {turn} " * 9)
        for turn in range(20_000)
    ]
    assert run_chat_audit(create_turns_df(spark, rows)) == expected_audit(rows)
    assert run_chat_audit(create_turns_df(spark, [])) == Counter()


def test_turns_per_part_splits_long_conversation(spark):
    turns_df = create_turns_df(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(10)]
    )
    parts = ChatTemplate().format(turns_df, turns_per_part=4).orderBy("part").collect()
    assert [len(part.loss_mask) for part in parts] == [4, 4, 2]
    assert (
        "".join(part.text for part in parts)
        == ChatTemplate().format(turns_df).first().text
    )


def test_parse_returns_null_for_malformed_input(spark):
    texts = [
        "",
        "### User: cut off",
        "User: a</turn>\n",
        "### User: a ### b</turn>\n### User: c</turn>\n",
    ]
    parsed_df = table(spark, "text string", [(text,) for text in texts]).select(
        ChatTemplate().parse(F.col("text"))
    )
    assert [row[0] for row in parsed_df.collect()] == [
        [],
        None,
        [None],
        [None, ("user", "c")],
    ]


@pytest.mark.parametrize(
    "markers",
    [{"closing": "\n"}, {"opening": "\\x"}, {"closing": "<a<"}, {"separator": "::"}],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
