"""Detect personal data (PII) with regex rules and bootstrap more identifiers from their context.

Rule matches are the seeds, and the words before or after a mention are its context patterns.
Patterns and values form a bipartite graph and are scored alternately (Agichtein and Gravano, 2000):
patterns by the confidence of their values, and values by the high-confidence patterns they occur
in. For example, "reach me at" is learned from email addresses and then finds handles no rule covers.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm.frames import (
    DOC_KEY_COLUMNS,
    Materializer,
    join_doc_results,
    body,
    build_doc_key,
    aggregate_per_key,
    scratch_tables,
)
from epitally.operators.joins import is_small

# Seed regexes. Quantifiers are possessive and matches cannot start mid-run. This gives the same
# matches as the naive regexes, but in linear time and without deep recursion.
BASE_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LEARNED_KIND = "identifier"

# Candidate identifiers: tokens with a digit, "@" or "_". Adjacent digit groups form one token.
_CANDIDATE_REGEX = r"(?<![\w@])(?=[A-Za-z]*+[./-]?[0-9@_])[\w@]++(?:(?:[./-]|(?<=[0-9])\x20(?=[0-9]))[\w@]++)*+"
_REGEX_BY_KIND = {**BASE_RULES, LEARNED_KIND: _CANDIDATE_REGEX}
_CONTEXT_CHARS = 80
_PATTERN_COLUMNS = ["side", "cue"]
# Learned values always get lower confidence than seeds, to limit semantic drift.
_LEARNED_CONFIDENCE = 0.9


def find_personal_data(
    docs: DataFrame,
    iterations: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.5,
    min_specificity: float = 0.5,
) -> DataFrame:
    """Add ``findings``: each span's kind, start, end and confidence, ordered by start, then kind.

    Offsets are in code points, end exclusive. ``BASE_RULES`` matches are leftmost and
    non-overlapping per kind, and are reported with confidence 1 if valid: IP addresses need octets
    up to 255, cards 14 to 19 digits and a valid Luhn checksum, and phone numbers 10 to 15 digits.

    A pattern is the one or two words on one side of a mention. It is accepted if at least
    ``min_specificity`` of its corpus occurrences have a mention on that side, at least
    ``min_support`` of its distinct values are trusted, and the smoothed mean trust of its values
    reaches ``min_confidence``. Other values of accepted patterns are reported as ``identifier``
    unless they overlap a rule match, and are trusted in the next of the ``iterations`` rounds.

    Texts are not truncated, and null or empty texts have no findings. Duplicate rows get the same
    result and add no support. Ids may be null or duplicated.
    Empty input returns no rows. Other columns are preserved unless an output column replaces them.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        mentions = materialize(_extract_mentions(docs))
        edges = materialize(
            _build_value_pattern_edges(
                docs, mentions, min_support, min_specificity, materialize
            )
        )
        is_seed = F.col("kind") != LEARNED_KIND
        findings = mentions.where(is_seed).withColumn("trust", F.lit(1.0))
        if not edges.isEmpty():
            seeds = aggregate_per_key(
                findings, ["value"], F.max("trust").alias("trust")
            )
            trusted_values = _bootstrap_confidence(
                edges, seeds, iterations, min_support, min_confidence, materialize
            )
            findings = findings.unionByName(
                mentions.where(~is_seed).join(trusted_values, "value")
            )

        kind_order = F.array_position(F.lit(list(_REGEX_BY_KIND)), F.col("kind"))
        span = F.struct(
            "kind", "start", "end", F.col("trust").alias("confidence")
        ).alias("span")
        spans = F.sort_array(F.collect_list(F.struct("start", kind_order, span)))[
            "span"
        ]
        joined, result_col = join_doc_results(
            docs, findings.groupBy(*DOC_KEY_COLUMNS).agg(spans.alias("spans"))
        )
    return joined.withColumn(
        "findings", F.coalesce(F.col(result_col)["spans"], F.array())
    ).drop(result_col)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return valid rule matches and candidates that do not overlap them, with their ``patterns``.

    Spark does not return match offsets, so they are computed as running sums of match and gap lengths.
    """
    texts = docs.select(*build_doc_key(), body().alias("text")).where(
        F.col("text").rlike("[0-9@_]")
    )
    scans = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(regex), 0).alias("value"),
            F.split("text", regex).alias("before"),
        )
        for kind, regex in _REGEX_BY_KIND.items()
    ]
    after = F.slice("before", 2, F.size("value")).alias("after")
    matches = (
        texts.select(*DOC_KEY_COLUMNS, F.inline(F.array(*scans)))
        .select(
            *DOC_KEY_COLUMNS,
            "kind",
            F.posexplode(F.arrays_zip("value", "before", after))
        )
        .select(*DOC_KEY_COLUMNS, "kind", "pos", "col.*")
        .where(F.col("value").isNotNull())
    )
    offset_delta = (F.length("before") + F.length("value")).alias("step")
    mention = F.when(
        _is_valid_match(),
        F.struct("value", _extract_context_patterns().alias("patterns")),
    ).alias("mention")
    deduplicated = matches.select(
        *DOC_KEY_COLUMNS, "kind", "pos", offset_delta, mention
    )
    deduplicated = deduplicated.groupBy(*deduplicated.columns).agg(
        F.count("*").alias("copies")
    )

    end = F.sum("step").over(
        Window.partitionBy(*DOC_KEY_COLUMNS, "kind").orderBy("pos")
    )
    with_offsets = (
        deduplicated.repartition(*DOC_KEY_COLUMNS)
        .select(*DOC_KEY_COLUMNS, "kind", "copies", "mention.*", end.alias("end"))
        .where(F.col("value").isNotNull())
        .withColumn("start", F.col("end") - F.length("value"))
    )
    # Sort seeds by their first character and candidates by their last, so a candidate's window
    # frame contains exactly the seeds that start before it ends.
    is_seed = F.col("kind") != LEARNED_KIND
    sort_key = F.when(is_seed, F.col("start")).otherwise(F.col("end") - 1)
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(sort_key)
    )
    should_keep = is_seed | (F.coalesce(max_seed_end, F.lit(0)) <= F.col("start"))
    return (
        with_offsets.withColumn("is_free", should_keep).where("is_free").drop("is_free")
    )


def _is_valid_match() -> Column:
    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_octet(part: Column) -> Column:
        return part.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), compute_luhn_term
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return (
        F.when(kind == "ip", F.forall(F.split(value, r"\."), is_octet))
        .when(kind == "card", F.when(F.length(digits).between(14, 19), passes_luhn))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == LEARNED_KIND, F.length(value).between(5, 100))
        .otherwise(True)
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _extract_context_patterns() -> Column:
    words_before = F.reverse(_extract_words(F.right("before", F.lit(_CONTEXT_CHARS))))
    words_after = _extract_words(F.left("after", F.lit(_CONTEXT_CHARS)))
    cues = [("before", F.reverse(F.slice(words_before, 1, size))) for size in (1, 2)]
    cues += [("after", F.slice(words_after, 1, size)) for size in (1, 2)]
    patterns = [
        F.struct(F.lit(side).alias("side"), F.array_join(words, " ").alias("cue"))
        for side, words in cues
    ]
    return F.array_distinct(
        F.filter(F.array(*patterns), lambda pattern: pattern["cue"] != "")
    )


def _build_value_pattern_edges(
    docs: DataFrame,
    mentions: DataFrame,
    min_support: int,
    min_specificity: float,
    materialize: Materializer,
) -> DataFrame:
    """Return distinct (pattern, value) pairs for patterns with enough support and specificity."""
    edges = mentions.select("value", "copies", F.inline("patterns"))
    edges = edges.groupBy(*_PATTERN_COLUMNS, "value").agg(F.sum("copies").alias("uses"))
    supported_patterns = materialize(
        edges.groupBy(*_PATTERN_COLUMNS)
        .agg(F.sum("uses").alias("uses"), F.count("*").alias("values"))
        .where(F.col("values") >= min_support)
    )
    specific_patterns = supported_patterns.join(
        _count_ngrams(docs, supported_patterns.select("cue")), "cue"
    ).where(F.col("uses") >= min_specificity * F.col("count"))
    return edges.join(
        materialize(specific_patterns), _PATTERN_COLUMNS, "left_semi"
    ).drop("uses")


def _count_ngrams(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """Count word unigrams and bigrams, filtered to ``cues`` if it is small enough to broadcast."""
    words = docs.select(_extract_words(body()).alias("word"))
    next_words = F.slice("word", 2, F.size("word")).alias("next")
    pairs = words.select(F.inline(F.arrays_zip("word", next_words)))
    bigram = F.concat("word", F.lit(" "), "next")
    ngrams = pairs.select(F.stack(F.lit(2), "word", bigram).alias("cue"))
    if is_small(cues):
        ngrams = ngrams.join(F.broadcast(cues), "cue", "left_semi")
    return ngrams.groupBy("cue").count()


def _bootstrap_confidence(
    edges: DataFrame,
    seeds: DataFrame,
    iterations: int,
    min_support: int,
    min_confidence: float,
    materialize: Materializer,
) -> DataFrame:
    """Iteratively compute the ``trust`` score of each seed and learned ``value``."""
    trusted_values = seeds
    for _ in range(iterations):
        # Smooth with one unseen value per pattern, so a few chance matches carry little weight.
        confidence = F.round(F.sum("trust") / (F.count("*") + 1), 9).alias("confidence")
        accepted_patterns = (
            edges.join(trusted_values, "value", "left")
            .groupBy(*_PATTERN_COLUMNS)
            .agg(confidence, F.count("trust").alias("support"))
            .where(
                (F.col("support") >= min_support)
                & (F.col("confidence") >= min_confidence)
            )
        )
        trust = F.round(
            _LEARNED_CONFIDENCE * (1 - F.product(1 - F.col("confidence"))), 6
        )
        learned_values = (
            edges.join(accepted_patterns, _PATTERN_COLUMNS)
            .groupBy("value")
            .agg(trust.alias("trust"))
        )
        trusted_values = materialize(
            seeds.union(learned_values)
            .groupBy("value")
            .agg(F.max("trust").alias("trust"))
        )
    return trusted_values
