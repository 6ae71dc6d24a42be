"""Detect personal data (PII) by matching fixed formats, then discovering identifiers in the same contexts.

Validated emails, IP addresses, card numbers and phone numbers serve as seeds. The words around each mention
define context patterns, such as "reach me at _". Patterns and their values form a bipartite graph, which is
scored iteratively as in Snowball (Agichtein and Gravano, 2000): a pattern's confidence comes from the values
it matches, and a new value takes the confidence of its best pattern. This detects handles, account numbers
and similar identifiers without format-specific rules. The implementation uses only built-in Spark expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    format_string,
    greatest,
    lead,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    signum,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from quotabook.llm.tables import (
    settled,
    text_key,
    temp_column_name,
    join_document_results,
)
from quotabook.sources.scratch import materialize

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 48
_DOCUMENT_KEY = ("doc_id", "text_key")


@dataclass(frozen=True)
class _PiiFormat:
    """A PII regex, a cheap prefilter with no false negatives, and a validator for each match."""

    regex: str
    worth_searching: Callable[[Column], Column]
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (index % 2 + 1)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    luhn_sum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, term: acc + term
    )
    return when(
        length(_extract_digits(value)).between(13, 19), luhn_sum % 10 == 0
    ).otherwise(False)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on texts of any length.
_PII_FORMATS = {
    "email": _PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda _: lit(True),
    ),
    "ip": _PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        _is_ip,
    ),
    "card": _PiiFormat(
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"),
        _is_card,
    ),
    "phone": _PiiFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    # To exclude ordinary words and small numbers, require at least six characters, including a digit, `_` or `@`.
    DISCOVERED_KIND: _PiiFormat(
        r"(?<![\p{L}0-9_@])(?<!\p{L}[./-])(?=[\p{L}0-9_@./-]{6})(?:\p{L}++[./-]?+)*+[0-9_@](?:[./-]?[\p{L}0-9_@]++)*+",
        lambda _: lit(True),
        lambda value: length(value) >= 6,
    ),
}
PII_KINDS = tuple(_PII_FORMATS)


@dataclass(frozen=True)
class BootstrappingConfig:
    """Settings for scoring and accepting context patterns.

    A pattern's confidence is the total confidence of its distinct values divided by (their count + `doubt`).
    The smoothing term `doubt` penalizes patterns with few seeds, and duplicate texts add no evidence. Patterns that
    reach `least_confidence` propagate their confidence to the values they match, for at most `passes` iterations.
    """

    least_confidence: float = 0.7
    doubt: float = 1.0
    passes: int = 3


@settled
def find_personal_data(
    docs: DataFrame,
    bootstrapping: BootstrappingConfig = BootstrappingConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, `text_key` and `spans` for each document that contains PII.

    Each span has a `kind` (one of `PII_KINDS`), `start` and `end` (zero-based code point offsets, end exclusive)
    and `confidence`. Spans are sorted by kind and start. Fixed formats are matched independently and may overlap;
    discovered identifiers never overlap them. `known` can supply extra seeds in a `value` column, such as account
    numbers or leaked keys, so that similar identifiers are also detected.
    """
    mentions = materialize(_extract_mentions(docs))
    validated = mentions.filter(col("kind") != DISCOVERED_KIND)
    seeds = (
        validated.select("value")
        if known is None
        else validated.select("value").union(known.select("value"))
    )
    accepted_values = _bootstrap_values(mentions, seeds, bootstrapping)
    discovered = mentions.filter(col("kind") == DISCOVERED_KIND).join(
        accepted_values, "value"
    )
    spans = validated.withColumn("confidence", lit(1.0)).unionByName(discovered)
    span = struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = sort_array(
        collect_list(struct(array_position(lit(list(PII_KINDS)), col("kind")), span))
    )
    return spans.groupBy(*_DOCUMENT_KEY).agg(sorted_spans["span"].alias("spans"))


def with_personal_data(
    docs: DataFrame,
    bootstrapping: BootstrappingConfig = BootstrappingConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Add the `spans` from `find_personal_data` to every row, overwriting any existing column of that name.

    Texts are searched in full, regardless of length; null or empty texts have no spans. Rows with a null or
    duplicate id get the spans for their own text. Empty input produces empty output.
    """
    result_col = temp_column_name()
    annotated = join_document_results(
        docs, find_personal_data(docs, bootstrapping, known), result_col
    )
    return annotated.withColumn(
        "spans", coalesce(col(result_col)["spans"], array())
    ).drop(result_col)


def redact_spans(text: str = "text", spans: str = "spans") -> Column:
    """Replace each span in the text with `[kind]`. Overlapping spans are merged and use the first span's kind."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(acc["text"], acc["read"] + 1, span["start"] - acc["read"])
        segment = when(
            span["start"] >= acc["read"], format_string("%s[%s]", gap, span["kind"])
        ).otherwise("")
        offset = greatest(acc["read"], span["end"])
        return struct(
            acc["text"].alias("text"),
            concat(acc["done"], segment).alias("done"),
            offset.alias("read"),
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["done"], substr(acc["text"], acc["read"] + 1))

    sorted_spans = array_sort(
        spans, lambda left, right: signum(left["start"] - right["start"]).cast("int")
    )
    initial = struct(
        col(text).alias("text"),
        lit("").alias("done"),
        lit(0).cast("bigint").alias("read"),
    )
    return aggregate(sorted_spans, initial, redact_span, append_remainder)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract the valid matches for all formats, with their offsets and `before` and `after` context."""
    text = col("text")

    def find_matches(kind: str, fmt: _PiiFormat) -> Column:
        # Match i lies between gaps i and i + 1, so the last gap is paired with null.
        values = regexp_extract_all(text, lit(fmt.regex), 0)
        matches = zip_with(
            split(text, fmt.regex),
            values,
            lambda gap, value: _build_match_struct(kind, gap, value),
        )
        return when(fmt.worth_searching(text), matches).otherwise(array())

    matches = (
        docs.select("doc_id", "text")
        .filter(text.rlike("[0-9_@]"))
        .select(
            "doc_id",
            text_key(),
            posexplode(
                concat(*(find_matches(*entry) for entry in _PII_FORMATS.items()))
            ),
        )
        .select(*_DOCUMENT_KEY, "pos", "col.*")
        .distinct()
    )
    match_window = Window.partitionBy(*_DOCUMENT_KEY, "kind").orderBy("pos")
    end = F.sum(col("gap_chars") + length("value")).over(match_window)
    is_valid = coalesce(
        *(
            when(col("kind") == kind, fmt.valid(col("value")))
            for kind, fmt in _PII_FORMATS.items()
        )
    )
    valid_matches = (
        matches.repartition(*_DOCUMENT_KEY)
        .withColumns({"end": end, "after": lead("gap_head").over(match_window)})
        .filter(col("value").isNotNull() & is_valid)
        .withColumn("start", col("end") - length("value"))
    )

    is_seed = col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy(*_DOCUMENT_KEY)
    max_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (max_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    mentions = valid_matches.withColumn("overlaps", overlaps_seed).filter(
        is_seed | ~col("overlaps")
    )
    return mentions.select(
        *_DOCUMENT_KEY, "kind", "start", "end", "value", "before", "after"
    )


def _build_match_struct(kind: str, gap: Column, value: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        length(gap).alias("gap_chars"),
        F.left(gap, lit(_CONTEXT_CHARS)).alias("gap_head"),
        F.right(gap, lit(_CONTEXT_CHARS)).alias("before"),
        value.alias("value"),
    )


def _context_patterns() -> Column:
    """Build a mention's context patterns: the previous word, the previous two words, and one word on each side."""

    def extract_words(context_col: str, regex: str) -> Column:
        return nullif(
            regexp_extract(regexp_replace(lower(context_col), r"\s+", " "), regex, 0),
            lit(""),
        )

    prev_word = extract_words("before", r"\p{L}++\P{L}*+\z")
    prev_bigram = extract_words("before", r"\p{L}++\P{L}++\p{L}++\P{L}*+\z")
    next_word = extract_words("after", r"\A\P{L}*+\p{L}++")
    wildcard = lit("_")
    patterns = (
        concat(prev_word, wildcard),
        concat(prev_bigram, wildcard),
        concat(prev_word, wildcard, next_word),
    )
    return array_compact(array(*patterns))


def _bootstrap_values(
    mentions: DataFrame, seeds: DataFrame, config: BootstrappingConfig
) -> DataFrame:
    """Return the seeds and the values bootstrapped from them, each with its `confidence`."""
    graph = materialize(
        mentions.select(
            "value", explode(_context_patterns()).alias("pattern")
        ).distinct()
    )
    values = materialize(seeds.distinct().withColumn("confidence", lit(1.0)))
    # Sum as decimals so that floating-point summation order cannot push a pattern across the threshold.
    confidence = F.sum(col("confidence").cast("decimal(7,6)")).cast("double") / (
        count("*") + config.doubt
    )
    for _ in range(config.passes):
        patterns = (
            graph.join(values, "value", "left")
            .groupBy("pattern")
            .agg(confidence.alias("confidence"))
        )
        accepted_patterns = materialize(
            patterns.filter(col("confidence") >= config.least_confidence)
        )
        extracted = graph.join(accepted_patterns, "pattern").select(
            "value", "confidence"
        )
        values = materialize(
            values.union(extracted)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
    return values
