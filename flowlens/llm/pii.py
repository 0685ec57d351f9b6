"""Find personal data by fixed rules, and learn from its contexts where to find more.

Email addresses, IP addresses, card and phone numbers are the seeds. The words beside them become
patterns. Patterns and identifiers form a graph, over which trust spreads from the seeds, and a
trusted pattern marks the identifiers beside it that no rule knows. Only built-in functions run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.columns import wrap_rows, content_key, text_of, unwrap_rows
from flowlens.llm.spans import (
    SubstringFn,
    bind_once,
    find_spans,
    sort_spans,
    filter_non_overlapping,
    empty_spans,
    filter_by_kind,
    with_fast_substring,
)
from flowlens.operators.joins import fits_broadcast, join_lookup, join_sparse
from flowlens.sources.storage import stage_as_parquet

SEED_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"

# Look-behinds and possessive repeats change no match; they keep long runs of one character linear.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
# A token that holds a digit, without the punctuation after it.
_IDENTIFIER_PATTERN = r"(?<![\w./-])(?=[A-Za-z_./-]*+[0-9])[\w./-]*[A-Za-z0-9]"
# An address or code counts as one word, so that its parts don't pass for the context of the next.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:[.@_+/-][\p{L}\p{N}]++)*+"
_CONTEXT_CHARS = 64
_PATTERN_KEYS = ["side", "phrase"]


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is trusted.

    At least ``min_specificity`` of its phrase's occurrences in the corpus must be beside an
    identifier, which rules out common words. It needs ``min_support`` different trusted identifiers,
    and a ``confidence`` of ``min_confidence``: its identifiers' summed trust, divided by their number
    plus one. Trust spreads for at most ``iterations`` steps.
    """

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.05


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(match: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), weighted)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.length(_extract_digits(match)).between(12, 19) & passes_luhn


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_candidate_identifier(match: Column) -> Column:
    return F.length(match).between(6, 64) & (F.length(_extract_digits(match)) >= 4)


def find_seed_spans(text: Column) -> Column:
    """The spans that the fixed rules find. Each kind is searched on its own, so kinds may overlap."""
    emails = F.when(
        text.contains("@"), find_spans(text, "email", _EMAIL_PATTERN)
    ).otherwise(empty_spans())
    numbers = F.concat(
        find_spans(text, "ip", _IP_PATTERN, _is_ip),
        find_spans(text, "card", _CARD_PATTERN, _is_card),
        find_spans(text, "phone", _PHONE_PATTERN, _is_phone),
    )
    return F.concat(
        emails, F.when(text.rlike("[0-9]"), numbers).otherwise(empty_spans())
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _build_mention(excerpt: SubstringFn, span: Column) -> Column:
    """A span with a hash of its value, and as patterns the one and two words on either side."""
    start, end = span["start"], span["end"]

    def patterns(side: str, nearest: Column, first: Column, second: Column) -> Column:
        phrases = (nearest, F.concat(first, F.lit(" "), second))
        return F.array(
            *(
                F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))
                for phrase in phrases
            )
        )

    before = F.reverse(
        _extract_words(excerpt(F.greatest(start - _CONTEXT_CHARS, F.lit(0)), start))
    )
    after = _extract_words(excerpt(end, end + _CONTEXT_CHARS))
    contexts = F.concat(
        bind_once(
            before,
            lambda words: patterns(
                "before", F.get(words, 0), F.get(words, 1), F.get(words, 0)
            ),
        ),
        bind_once(
            after,
            lambda words: patterns(
                "after", F.get(words, 0), F.get(words, 0), F.get(words, 1)
            ),
        ),
    )
    instance = F.xxhash64(excerpt(start, end))
    return F.struct(
        span.alias("span"), instance.alias("instance"), contexts.alias("patterns")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """A row per seed or possible identifier in a text, and pattern beside it."""
    text = F.col("text")
    codes = find_spans(
        text, LEARNED_KIND, _IDENTIFIER_PATTERN, _is_candidate_identifier
    )
    spans = F.concat(
        "seeds",
        filter_by_kind(
            filter_non_overlapping(F.concat("seeds", codes)), [LEARNED_KIND]
        ),
    )
    mentions = with_fast_substring(
        text,
        lambda excerpt: F.transform(spans, lambda span: _build_mention(excerpt, span)),
    )
    return stage_as_parquet(
        texts.where(text.rlike("[0-9@]"))
        .select(
            "text",
            content_key(text).alias("content"),
            find_seed_spans(text).alias("seeds"),
        )
        .select("content", F.inline(mentions))
        .select("content", "span", "instance", F.inline("patterns"))
        .where("phrase IS NOT NULL")
    )


def _count_phrase_occurrences(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often phrases of one or two words occur in all texts, for at least the given ones."""
    pairs = bind_once(
        _extract_words(F.col("text")),
        lambda words: F.arrays_zip(words, F.slice(words, 2, F.size(words))),
    )
    everywhere = texts.select(F.inline(pairs).alias("word", "following")).select(
        F.explode(F.array("word", F.concat("word", F.lit(" "), "following"))).alias(
            "phrase"
        )
    )
    if fits_broadcast(phrases):
        everywhere = everywhere.join(F.broadcast(phrases), "phrase", "left_semi")
    return everywhere.groupBy("phrase").agg(F.count("*").alias("occurrences"))


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """The distinct edges between identifiers and those patterns that could come to be trusted."""
    edges = stage_as_parquet(
        mentions.groupBy(*_PATTERN_KEYS, "instance").agg(
            F.count("*").alias("mentions"),
            F.bool_or(F.col("span.kind") != LEARNED_KIND).alias("is_seed"),
        )
    )
    supported = stage_as_parquet(
        edges.groupBy(*_PATTERN_KEYS)
        .agg(F.count("*").alias("instances"), F.sum("mentions").alias("beside"))
        .where(F.col("instances") >= settings.min_support)
    )
    specific = stage_as_parquet(
        supported.join(
            _count_phrase_occurrences(texts, supported.select("phrase")), "phrase"
        )
        .where(F.col("beside") >= F.col("occurrences") * settings.min_specificity)
        .select(*_PATTERN_KEYS, "instances")
    )
    return stage_as_parquet(join_lookup(edges, specific, _PATTERN_KEYS))


def _select_trusted_patterns(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    graph = _build_pattern_graph(texts, mentions, settings)
    seeds = graph.where("is_seed").select(
        "instance", F.lit(1).cast("decimal(7,6)").alias("trust")
    )

    # Trust is a decimal, so that sums don't depend on the order in which rows arrive.
    def score(trusted: DataFrame) -> DataFrame:
        confidence = (F.sum("trust") / (F.col("instances") + 1)).cast("decimal(7,6)")
        return stage_as_parquet(
            graph.join(
                stage_as_parquet(
                    trusted.groupBy("instance").agg(F.max("trust").alias("trust"))
                ),
                "instance",
            )
            .groupBy(*_PATTERN_KEYS, "instances")
            .agg(F.count("*").alias("support"), confidence.alias("confidence"))
            .where(F.col("support") >= settings.min_support)
            .where(F.col("confidence") >= settings.min_confidence)
        )

    patterns, total = score(seeds), None
    for _ in range(settings.iterations - 1):
        earlier = total
        total = patterns.agg(F.sum("confidence")).first()[0]
        if total == earlier:
            break
        vouched = join_lookup(graph.drop("instances"), patterns, _PATTERN_KEYS).select(
            "instance", "confidence"
        )
        patterns = score(seeds.union(vouched))
    return patterns


def learn_patterns(
    docs: DataFrame, text: str = "text", settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """The trusted patterns: ``side``, ``phrase``, ``instances``, ``support`` and ``confidence``.

    A seed's trust is 1, and any other identifier's is the confidence of its best trusted pattern. An
    identifier counts once however often it is repeated, so copies cannot make a pattern.
    """
    texts = docs.select(text_of(text).alias("text"))
    return _select_trusted_patterns(texts, _extract_mentions(texts), settings)


def find_pii(
    docs: DataFrame,
    text: str = "text",
    settings: BootstrapConfig = BootstrapConfig(),
    patterns: DataFrame | None = None,
) -> DataFrame:
    """Add the ``spans`` of personal data, by start and then kind, ready for :func:`spans.redact`.

    These are all seeds, and as kind ``identifier`` the tokens of 6 to 64 characters with four or more
    digits that overlap no seed and stand beside a trusted pattern. Without ``patterns``, those are
    learned from the documents themselves. A null or empty text has no spans; copies have the same.
    Every row stays, with all its columns but any earlier ``spans``.
    """
    texts = wrap_rows(docs, text=text_of(text))
    mentions = _extract_mentions(texts)
    if patterns is None:
        patterns = _select_trusted_patterns(texts, mentions, settings)
    unknown = mentions.where(F.col("span.kind") == LEARNED_KIND)
    learned = stage_as_parquet(
        join_lookup(
            unknown, patterns.select(*_PATTERN_KEYS), _PATTERN_KEYS, "left_semi"
        )
        .groupBy("content")
        .agg(F.collect_set("span").alias("learned"))
    )
    seeded = texts.select(
        "row",
        content_key(F.col("text")).alias("content"),
        find_seed_spans(F.col("text")).alias("seeds"),
    )
    spans = F.concat("seeds", F.coalesce("learned", empty_spans()))
    return unwrap_rows(
        join_sparse(seeded, learned, ["content"]),
        spans=sort_spans(spans, [*SEED_KINDS, LEARNED_KIND]),
    )
