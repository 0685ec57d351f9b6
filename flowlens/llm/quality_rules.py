"""Filter documents by thresholds that adapt to each language and source.

What is normal for German forum posts is odd for English news, so no signal has a fixed cutoff.
Its quartiles are read from a sketch of the group, and values far outside them are rejected. A clean
group therefore loses nothing, as it would under a percentile cut. Only built-in functions run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.columns import wrap_rows, column, text_of, unwrap_rows
from flowlens.operators.joins import join_lookup
from flowlens.sources.storage import stage_as_parquet

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
GROUP_COLUMNS = ("lang", "source")

# Sketch buckets are 1 % wide, and no narrower than that share of this value.
_BUCKET_WIDTH = log(1.01)
_RESOLUTION = 0.01


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``COUNTS``, rejected when too high and, if ``two_sided``, when too low.

    ``min_spread`` stands in for a smaller distance between the quartiles. Without it, a group whose
    documents mostly have no symbols would reject those that have one.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("dup_lines", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeat_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """A document fails outright below ``min_words`` or above ``max_repeat_percent`` repeated words.

    The others set the thresholds, at ``reach`` times the spread beyond their quartiles. A group of
    fewer than ``min_group`` of them takes those of the next wider group: language, then corpus.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    groups: Sequence[str] = GROUP_COLUMNS
    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_group: int = 100

    def measure(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the ``COUNTS`` and ``base_failed``, without a shuffle. A null or empty text has all 0.

        Words are split at ASCII white space. ``n_lines`` counts lines with a word, ``n_dup_lines``
        those equal to an earlier one, and ``n_repeat_words`` the words in any run of three that the
        text has more than once.
        """
        lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
        parts = wrap_rows(docs, text=text_of(text)).select(
            "row",
            F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words"),
            lines.alias("lines"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
            F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        )
        sized = parts.withColumns(
            {
                "n_words": F.size("words"),
                "word_chars": F.length(F.concat_ws("", "words")),
                "n_lines": F.size("lines"),
                "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            }
        )
        counts = {name: F.col(name).cast("long") for name in COUNT_COLUMNS}
        too_repetitive = (
            counts["n_repeat_words"] * 100 > counts["n_words"] * self.max_repeat_percent
        )
        failed = (counts["n_words"] < self.min_words) | too_repetitive
        return unwrap_rows(_with_repeat_word_count(sized), **counts, base_failed=failed)

    def sketch(self, measured: DataFrame) -> DataFrame:
        """Quantile sketches of measured documents: per ``scope``, ``signal`` and ``bucket``, a count ``n``.

        Buckets grow geometrically, as in DDSketch. A sketch is small however large its group, does not
        depend on partitioning, and merges with that of other documents by :func:`merge_sketches`.
        """
        buckets = (
            F.struct(
                F.lit(signal.name).alias("signal"),
                _bucket_index(signal.value).alias("bucket"),
            )
            for signal in self.signals
        )
        return (
            measured.where("NOT base_failed")
            .select(self._scope().alias("scope"), F.inline(F.array(*buckets)))
            .groupBy("scope", "signal", "bucket")
            .agg(F.count("*").alias("n"))
        )

    def thresholds(self, sketches: DataFrame) -> DataFrame:
        """Per ``scope``, the ``limits`` (``low`` and ``high``) of each signal.

        A scope lists a group's values, or the first of them for a wider group. Scopes of fewer than
        ``min_group`` documents are left out, except the empty one, which is the whole corpus.
        """
        wider = F.array(
            *(F.slice("scope", 1, depth) for depth in range(len(self.groups) + 1))
        )
        sketch = Window.partitionBy("scope", "signal")
        ranked = merge_sketches(
            sketches.withColumn("scope", F.explode(wider))
        ).withColumns(
            {
                "so_far": F.sum("n").over(sketch.orderBy("bucket")),
                "total": F.sum("n").over(sketch),
            }
        )

        def limits(signal: QualitySignal) -> Column:
            own = F.col("signal") == signal.name
            first, third = (
                _bucket_midpoint(
                    F.min(
                        F.when(
                            own & (F.col("so_far") * 4 >= F.col("total") * quarters),
                            F.col("bucket"),
                        )
                    )
                )
                for quarters in (1, 3)
            )
            margin = F.greatest(third - first, F.lit(signal.min_spread)) * self.reach
            low = first - margin if signal.two_sided else F.lit(0.0)
            return F.struct(low.alias("low"), (third + margin).alias("high")).alias(
                signal.name
            )

        return (
            ranked.where((F.col("total") >= self.min_group) | (F.size("scope") == 0))
            .groupBy("scope")
            .agg(F.struct(*map(limits, self.signals)).alias("limits"))
        )

    def judge(
        self, measured: DataFrame, thresholds: DataFrame | None = None
    ) -> DataFrame:
        """Add ``failed_signals`` and ``kept`` to measured documents. A value on a limit passes.

        Without ``thresholds`` they are learned from these documents, which are then read twice: store
        the result of :meth:`measure` first. A null language or source is a group like any other.
        Repeated rows each count and are each judged, and columns with these two names are replaced.
        """
        if thresholds is None:
            thresholds = stage_as_parquet(self.thresholds(self.sketch(measured)))
        values = F.struct(*(signal.value.alias(signal.name) for signal in self.signals))
        rows = wrap_rows(measured, group=self._scope(), values=values)
        depths = range(len(self.groups), -1, -1)
        for depth in depths:
            level = thresholds.where(F.size("scope") == depth).withColumnRenamed(
                "limits", f"limits_{depth}"
            )
            rows = join_lookup(
                rows.withColumn("scope", F.slice("group", 1, depth)),
                level,
                ["scope"],
                "left",
            )
        limits = F.coalesce(*(f"limits_{depth}" for depth in depths))

        def if_outside(name: str) -> Column:
            return F.when(
                ~F.col("values")[name].between(
                    limits[name]["low"], limits[name]["high"]
                ),
                name,
            )

        failed = F.array_compact(
            F.array(*(if_outside(signal.name) for signal in self.signals))
        )
        return unwrap_rows(
            rows,
            failed_signals=failed,
            kept=~F.col("row.base_failed") & (F.size(failed) == 0),
        )

    def _scope(self) -> Column:
        return F.array(*(column(name).cast("string") for name in self.groups)).cast(
            "array<string>"
        )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Combine sketches, say of daily deliveries, into exactly the sketch of all their documents."""
    together = reduce(DataFrame.unionByName, sketches)
    return together.groupBy("scope", "signal", "bucket").agg(F.sum("n").alias("n"))


def _bucket_index(value: Column) -> Column:
    return F.rint(F.log1p(value / _RESOLUTION) / _BUCKET_WIDTH).cast("int")


def _bucket_midpoint(bucket: Column) -> Column:
    return F.expm1(bucket * _BUCKET_WIDTH) * _RESOLUTION


def _with_repeat_word_count(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, given ``words``.

    Each run of three words becomes one number: a hash above, its position in the low 31 bits. Sorting
    these is cheap and brings equal hashes together. Only such suspects are then compared as text.
    """
    at = "int(mark & 2147483647)"
    steps = {
        "marks": """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
            (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 31) | i))""",
        "suspects": """filter(marks, (mark, i) ->
            shiftright(mark ^ get(marks, i - 1), 31) = 0 OR shiftright(mark ^ get(marks, i + 1), 31) = 0)""",
        "runs": f"""sort_array(transform(suspects, mark -> named_struct(
            'phrase', concat_ws(' ', words[{at}], words[{at} + 1], words[{at} + 2]), 'start', {at})))""",
        "starts": """sort_array(filter(runs, (run, i) ->
            run.phrase = get(runs, i - 1).phrase OR run.phrase = get(runs, i + 1).phrase).start)""",
        "n_repeat_words": """aggregate(transform(starts, (start, i) -> least(3, start - get(starts, i - 1))),
            0L, (total, fresh) -> total + fresh)""",
    }
    for name, step in steps.items():
        rows = rows.withColumn(name, F.expr(step))
    return rows
