"""Rule-based PII detection, extended by bootstrapping context patterns from known identifiers.

Rule matches and any caller-supplied identifiers are the seeds. The one or two words preceding an identifier
are its context *patterns*. Patterns and distinct identifiers form a bipartite graph whose two sides are scored
iteratively, following Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text Collections"
(2000). Implemented entirely in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import prevent_pushdown
from gustline.llm.documents import document_id, text_or_empty
from gustline.llm.pii_rules import BASE_RULES, RULES
from gustline.llm.skew import salted_join
from gustline.operators.lookup import prefilter_by_keys
from gustline.workspace import materialize

CONTEXT_CHARS = 80

_CANDIDATE_RULE_INDEX = len(BASE_RULES)


@dataclass(frozen=True)
class PiiFindings:
    """`documents` has one row per input row, with `doc_id` and `spans`. `patterns` holds the trusted patterns.

    A span has `start` and `end` (zero-based code point offsets, end exclusive), a `kind` and a `confidence`.
    Spans are sorted by start, then by rule order. Spans detected by context have the kind `identifier`.
    """

    documents: DataFrame
    patterns: DataFrame


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern to flag the identifier that follows it.

    - `min_selectivity`: minimum fraction of the pattern's corpus occurrences that precede an identifier.
      This excludes stop words such as "the".
    - `min_support`: minimum number of distinct known identifiers it precedes. Duplicate documents add no support.
    - `min_confidence`: minimum mean confidence of the identifiers it precedes, smoothed with one extra zero.
    - `decay`: factor applied to an identifier's best pattern confidence, so confidence drops with each iteration.
    - `steps`: maximum number of propagation iterations from the seeds.
    """

    min_selectivity: float = 0.2
    min_support: int = 3
    min_confidence: float = 0.5
    decay: float = 0.9
    steps: int = 3

    def __post_init__(self) -> None:
        if self.steps < 1:
            raise ValueError("at least one step is needed")

    def find(
        self, docs: DataFrame, known_identifiers: Sequence[str] = ()
    ) -> PiiFindings:
        """Detect PII in each document's full text. Context only adds spans, which never overlap rule-based ones.

        Pass a few `known_identifiers`, such as employee IDs, to seed detection of a kind that no rule covers.
        Null and empty texts have no spans. Each input row gets its own result, even with a null or duplicate id.
        Other columns are ignored, and empty input gives empty output. Texts are scanned twice and never shuffled.
        """
        matches = materialize(_find_matches(docs, known_identifiers))
        mentions = materialize(_resolve_mentions(matches))
        pattern_mentions = mentions.withColumn("pattern", F.explode("patterns"))
        patterns = self._trusted_patterns(
            materialize(self._graph(docs, pattern_mentions))
        )

        span_key = ("row", "start", "rule", "end")
        context_matches = salted_join(
            pattern_mentions.filter("NOT seed"), patterns, "pattern", spread_by="row"
        )
        inferred = context_matches.groupBy(*span_key).agg(
            (F.max("confidence") * self.decay).alias("confidence")
        )
        spans = (
            mentions.filter("seed")
            .select(*span_key, F.lit(1.0).alias("confidence"))
            .union(inferred)
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("start", "rule", "end", "confidence"))
        )
        spans_by_row = spans.groupBy("row").agg(
            F.transform(sorted_spans, _named_span).alias("spans")
        )
        all_rows = matches.filter(
            (F.col("rule") == _CANDIDATE_RULE_INDEX) & (F.col("number") == 0)
        ).select("row", "doc_id")
        documents = all_rows.join(spans_by_row, "row", "left")
        return PiiFindings(
            documents.select("doc_id", F.coalesce("spans", F.array()).alias("spans")),
            patterns,
        )

    def _graph(self, docs: DataFrame, pattern_mentions: DataFrame) -> DataFrame:
        """Build the edges from each selective `pattern` to each distinct `instance`, with a `seed` flag."""
        edges = materialize(
            pattern_mentions.groupBy("pattern", "instance").agg(
                F.max("seed").alias("seed"), F.count("*").alias("n")
            )
        )
        pattern_stats = edges.groupBy("pattern").agg(
            F.count("*").alias("instances"), F.sum("n").alias("introductions")
        )
        supported = materialize(
            pattern_stats.filter(F.col("instances") >= self.min_support)
        )
        selective = supported.join(
            _count_pattern_occurrences(docs, supported), "pattern"
        ).filter(F.col("introductions") >= F.col("occurrences") * self.min_selectivity)
        return salted_join(
            edges.drop("n"),
            selective.select("pattern"),
            "pattern",
            spread_by="instance",
        )

    def _trusted_patterns(self, edges: DataFrame) -> DataFrame:
        """Alternately score patterns from their instances and instances from their patterns."""
        patterns = self._scored_patterns(edges.withColumn("belief", F.lit(0.0)))
        for _ in range(0 if patterns.isEmpty() else self.steps - 1):
            trusted_edges = salted_join(
                edges, patterns, "pattern", spread_by="instance"
            )
            beliefs = trusted_edges.groupBy("instance").agg(
                (F.max("confidence") * self.decay).alias("belief")
            )
            patterns = self._scored_patterns(
                salted_join(edges, beliefs, "instance", spread_by="pattern", how="left")
            )
        return patterns

    def _scored_patterns(self, edges: DataFrame) -> DataFrame:
        belief = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("belief", F.lit(0.0)))
        scored = edges.groupBy("pattern").agg(
            (
                F.sum(belief.cast("decimal(12,11)")).cast("double") / (F.count("*") + 1)
            ).alias("confidence"),
            F.count_if(belief > 0).alias("support"),
        )
        is_trusted = (F.col("support") >= self.min_support) & (
            F.col("confidence") >= self.min_confidence
        )
        return materialize(scored.filter(is_trusted))


def _find_matches(docs: DataFrame, known_identifiers: Sequence[str]) -> DataFrame:
    """Return all rule matches, each with its distance from that rule's previous match and its context patterns.

    Every document gets a row for candidate number 0, even if it has no candidates.
    """
    text = F.col("text")
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        document_id(),
        text_or_empty().alias("text"),
    )
    # Prefilter in one cheap pass: rules that cannot match are run against an empty string.
    hints = F.regexp_replace(text, f"[^{''.join(rule.hints for rule in RULES)}]+", "")

    def split_by_rule(rule_index: int) -> Column:
        rule = RULES[rule_index]
        search_text = F.when(F.col("hints").rlike(f"[{rule.hints}]"), text).otherwise(
            ""
        )
        gaps = F.split(search_text, rule.pattern)
        values = F.regexp_extract_all(search_text, F.lit(rule.pattern), 0)
        segments = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
        return F.struct(F.lit(rule_index).alias("rule"), segments.alias("pieces"))

    rule_splits = texts.withColumn("hints", prevent_pushdown(hints)).select(
        "row", "doc_id", F.inline(F.array(*map(split_by_rule, range(len(RULES)))))
    )
    segments = rule_splits.select(
        "row", "doc_id", "rule", F.posexplode_outer("pieces").alias("number", "piece")
    )
    gap = F.col("piece.gap")
    value = F.col("piece.value")
    checks = (
        F.when(F.col("rule") == rule_index, rule.check(value))
        for rule_index, rule in enumerate(BASE_RULES)
    )
    words = _split_words(F.right(gap, F.lit(CONTEXT_CHARS)))
    attached_prefix, last_word, previous_word = (
        F.try_element_at(words, F.lit(-offset)) for offset in (1, 2, 3)
    )
    return segments.filter(
        value.isNotNull()
        | ((F.col("rule") == _CANDIDATE_RULE_INDEX) & (F.col("number") == 0))
    ).select(
        "row",
        "doc_id",
        "rule",
        "number",
        F.length(gap).alias("gap"),
        F.length(value).alias("length"),
        F.xxhash64(value).alias("instance"),
        F.coalesce(*checks, value.isin(list(known_identifiers))).alias("seed"),
        F.when(
            attached_prefix == "", _context_patterns(previous_word, last_word)
        ).alias("patterns"),
    )


def _resolve_mentions(matches: DataFrame) -> DataFrame:
    """Compute match offsets, then keep the seeds and any candidates that do not overlap a seed."""
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "rule").orderBy("number")
    )
    spans = matches.filter("length > 0").repartition("row").withColumn("end", end)
    spans = spans.withColumn("start", F.col("end") - F.col("length"))
    is_seed = F.col("seed")
    doc_window = Window.partitionBy("row")
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    mentions = spans.withColumn(
        "kept", is_seed | ((F.col("rule") == _CANDIDATE_RULE_INDEX) & ~overlaps)
    ).filter("kept")
    return mentions.select(
        "row", "rule", "start", "end", "instance", "seed", "patterns"
    )


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count corpus occurrences of `patterns`, whatever follows them. The result may include other patterns."""
    words = docs.select(prevent_pushdown(_split_words(text_or_empty())).alias("word"))
    bigrams = words.select(
        F.inline_outer(
            F.arrays_zip("word", F.array_prepend("word", "").alias("before"))
        )
    )
    last_words = patterns.select(F.substring_index("pattern", " ", -1).alias("word"))
    candidates = prefilter_by_keys(bigrams, last_words, F.col("word"))
    ngrams = candidates.select(
        F.explode_outer(_context_patterns(F.col("before"), F.col("word"))).alias(
            "pattern"
        )
    )
    return (
        prefilter_by_keys(ngrams, patterns, F.col("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("occurrences"))
    )


def _split_words(text: Column) -> Column:
    return F.split(F.lower(text), r"\P{L}+")


def _context_patterns(previous: Column, last: Column) -> Column:
    return F.when(previous != "", F.array(last, F.concat_ws(" ", previous, last))).when(
        last != "", F.array(last)
    )


def _named_span(span: Column) -> Column:
    kind = F.get(F.lit([rule.kind for rule in RULES]), span.rule)
    return F.struct(
        span.start.alias("start"),
        span.end.alias("end"),
        kind.alias("kind"),
        span.confidence.alias("confidence"),
    )
