"""Tests that PII rules match reference regexes and bootstrapping finds more identifiers. All PII is synthetic."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

from gustline.llm import queries
from gustline.llm.pii import BootstrapConfig
from tests.llm.corpus import collect_row_counts, documents, make_clean_text


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_rule_spans(findings) -> Counter:
    return Counter(
        (
            row.doc_id,
            tuple(
                (span.kind, span.start, span.end)
                for span in row.spans
                if span.kind != "identifier"
            ),
        )
        for row in findings.documents.collect()
    )


def find_identifiers(
    spark,
    texts: list[str],
    config: BootstrapConfig = BootstrapConfig(),
    known: tuple = (),
) -> set[str]:
    rows = config.find(
        documents(spark, list(enumerate(texts))), known
    ).documents.collect()
    return {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    }


def test_pii_report_matches_reference_rules_without_flagging_clean_documents(
    spark, medium_dir
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        kinds = [span[0] for span in spans]
        return (
            doc_id,
            *map(kinds.count, REFERENCE_RULES),
            sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        )

    rows = (
        queries.read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    )
    assert collect_row_counts(queries.personal_data(spark, medium_dir)) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_fuzzed_and_edge_case_rows_match_reference_rules(spark):
    rng = Random(6)
    fragments = [*"a_@.+- ()\n😀é٣019", "a@b.c", "1.2.3.4", "255.", "256.", "0007."]
    fragments += ["+1 (555) 010", "4111 1111 ", "0000"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 30)))) for n in range(3000)
    ]
    rows += [
        (None, "a@b.c_d@e.f"),
        (None, None),
        (1, ""),
        (2, "+4111111111119"),
        (2, "+4111111111119"),
    ]
    expected = Counter((doc_id, find_reference_spans(text)) for doc_id, text in rows)
    assert (
        collect_rule_spans(BootstrapConfig().find(documents(spark, rows))) == expected
    )
    assert {span[0] for _, spans in expected for span in spans} == set(REFERENCE_RULES)


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark):
    runs = ["a" * 500_000, "7" * 500_000, "1 " * 250_000, "+1" + "(" * 499_998]
    rows = [
        *enumerate(f"{run} x@y.z" for run in runs),
        (4, "x@" + "y." * 100_000 + "z"),
        (5, "x@y.z " * 20_000),
    ]
    expected = [(n, (("email", 500_001, 500_006),)) for n in range(4)] + [
        (4, (("email", 0, 200_003),))
    ]
    assert collect_rule_spans(
        BootstrapConfig().find(documents(spark, rows))
    ) == Counter([*expected, (5, find_reference_spans(rows[5][1]))])


def test_confidence_propagates_from_seeds_through_patterns_to_new_identifiers(spark):
    texts = [
        f"{make_clean_text(n, 9)}. Phone: +1 202 555 01{n:02}, thanks"
        for n in range(12)
    ]
    local_numbers = [f"555-02{n:02}" for n in range(6)]
    texts += [
        f"{make_clean_text(number, 9)} phone {number}. Or dial {number}"
        for number in local_numbers
    ]
    texts += ["please dial EXT-99/12 today", "invoice 555-0200 of 2024-01-02"]
    assert find_identifiers(
        spark, texts, BootstrapConfig(min_confidence=0.4, steps=1)
    ) == set(local_numbers)
    assert find_identifiers(spark, texts, BootstrapConfig(min_confidence=0.4)) == {
        *local_numbers,
        "EXT-99/12",
    }


def test_known_identifiers_bootstrap_detection_without_a_rule(spark):
    badges = tuple(f"QX-{number}7A" for number in range(100, 105))
    texts = [f"{make_clean_text(badge, 9)} badge no. {badge}" for badge in badges] + [
        "model QX-1057A"
    ]
    assert find_identifiers(spark, texts, known=badges[:3]) == set(badges)


def test_common_words_duplicates_and_ambiguous_contexts_yield_no_identifiers(spark):
    texts = [f"the user{n}@example.com and " + "the cat or " * 9 for n in range(9)] + [
        "the 2024-01-02"
    ]
    texts += ["signed user@example.com"] * 50 + ["signed 2024-01-03"]
    texts += [f"see 10.0.0.{n}" for n in range(4)] + [
        f"see RFC-100{n}" for n in range(9)
    ]
    assert find_identifiers(spark, texts) == set()


def test_empty_input_returns_no_rows(spark):
    assert BootstrapConfig().find(documents(spark, [])).documents.count() == 0
