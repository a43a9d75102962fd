"""Finding benchmark passages in training text by spaced seeds, with built-in functions only.

A spaced seed hashes the words that a mask such as ``1110100111`` marks with a one, so a word that was
changed under a zero does not hide a passage (Ma, Tromp and Li, "PatternHunter", 2002). The seeds of
the documents are joined with those of the benchmark. Each hit proposes how a document and an item
line up, and the words around it are then compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    md5,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tallybook.llm.lookups import join_findings
from tallybook.operators.skew import skew_aware_join, fits_broadcast, narrowed
from tallybook.sources.workspace import materialize


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` words in a row of which at most ``substitutions`` differ.

    A shorter item must occur whole and unchanged, and one of under ``min_words`` is too common to
    count. The masks must leave a seed intact in every such overlap, which is checked.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        worst_cases = [
            (self.window, changed)
            for changed in combinations(range(self.window), self.substitutions)
        ]
        for length, changed in [(self.min_words, ()), *worst_cases]:
            if not any(
                self._has_intact_seed(mask, length, changed) for mask in self.masks
            ):
                raise ValueError(
                    f"the masks miss an overlap of {length} words with changes at {changed}"
                )

    @staticmethod
    def _has_intact_seed(mask: str, length: int, changed: tuple[int, ...]) -> bool:
        placings = (
            ("0" * shift + mask).ljust(length, "0")
            for shift in range(length - len(mask) + 1)
        )
        return any(
            all(placing[place] == "0" for place in changed) for placing in placings
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add to every row whether it overlaps an item of ``benchmark``, a table of ``item_id`` and ``text``.

    The new columns are ``contaminated``, ``n_items`` and, for the overlap with the most equal words,
    ``item_id``, ``first_word`` and ``end_word`` in the document and ``matched_words``. Ties go to the
    lowest item and then the earliest place. Words are runs of letters and digits, in lower case.

    Texts of any length are read whole. A null or empty text overlaps nothing, on either side. Rows are
    judged by their text alone, so null and repeated ids do no harm, and a repeated item counts once.
    Other columns pass through, unless they have one of the new names.
    """
    judged = _join_contamination_results(docs, benchmark, rule, id_column, text_column)
    added = {
        "contaminated": col("n_items").isNotNull(),
        "n_items": coalesce("n_items", lit(0)),
        **{
            name: col("best")[name]
            for name in ("item_id", "first_word", "end_word", "matched_words")
        },
    }
    kept = (
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added
    )
    return judged.select(*kept, *(value.alias(name) for name, value in added.items()))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows that :func:`flag_contamination` does not flag, with all their columns unchanged."""
    return (
        _join_contamination_results(docs, benchmark, rule, id_column, text_column)
        .filter(col("n_items").isNull())
        .select("doc.*")
    )


def _join_contamination_results(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule,
    id_column: str,
    text_column: str,
) -> DataFrame:
    digest = unhex(md5(col(text_column).cast("string")))
    overlaps = _find_overlaps(
        docs.select(digest.alias("key"), col(text_column).alias("text")),
        benchmark,
        rule,
    )
    ranked = struct(
        (-col("matched_words")).alias("rank"),
        "item_id",
        "first_word",
        "end_word",
        "matched_words",
    )
    per_item = overlaps.groupBy("key", "item").agg(F.min(ranked).alias("best"))
    per_text = per_item.groupBy("key").agg(
        count("*").alias("n_items"), F.min("best").alias("best")
    )
    return join_findings(docs, digest, materialize(per_text), id_column)


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """One row for each way in which a distinct text and an item line up and overlap."""
    items = benchmark.select(
        xxhash64("item_id", "text").alias("item"),
        "item_id",
        _hashed_words().alias("words"),
    )
    items = materialize(
        items.filter(size("words") >= rule.min_words).dropDuplicates(["item"])
    )
    item_seeds = materialize(
        _generate_seeds(items, "item", rule)
        .filter("seed IS NOT NULL")
        .withColumnRenamed("at", "item_at")
    )

    hits = _join_seeds(
        _generate_seeds(
            texts.select("key", _hashed_words().alias("words")), "key", rule
        ),
        item_seeds,
    )
    alignments = hits.groupBy(
        "key", "item", (col("at") - col("item_at")).alias("shift")
    )
    alignments = materialize(
        alignments.agg(
            F.min("item_at").alias("first_hit"), F.max("item_at").alias("last_hit")
        )
    )

    # Only the stretch of the item that a window around a hit can reach travels on to the document.
    stretches = (
        skew_aware_join(alignments, items, ["item"], ["key", "shift"], "inner")
        .withColumn(
            "item_start", expr(f"greatest(first_hit - {rule.window}, -shift, 0)")
        )
        .selectExpr(
            "key",
            "item",
            "item_id",
            "item_start + shift AS start",
            f"slice(words, item_start + 1, last_hit + {rule.window} - item_start) AS wanted",
            f"least(size(words), {rule.window}) AS width",
            f"IF(size(words) < {rule.window}, 0, {rule.substitutions}) AS allowed",
        )
    )
    suspects = narrowed(
        texts, alignments.select("key"), alignments.count()
    ).dropDuplicates(["key"])
    return _verify_overlaps(
        stretches.join(suspects.select("key", _hashed_words().alias("words")), "key")
    )


def _hashed_words() -> Column:
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word))


def _generate_seeds(rows: DataFrame, owner: str, rule: OverlapRule) -> DataFrame:
    """The ``seed`` of every mask ``at`` every word; null where the mask reaches beyond the text."""
    seeds = []
    for number, mask in enumerate(rule.masks):
        marked = ", ".join(
            f"words[at + {place}]" for place, mark in enumerate(mask) if mark == "1"
        )
        seeds.append(
            f"IF(at + {len(mask)} <= size(words), xxhash64({number}, {marked}), NULL)"
        )
    places = rows.select(owner, "words", posexplode_outer("words").alias("at", "word"))
    return places.selectExpr(owner, "at", f"explode(array({', '.join(seeds)})) AS seed")


def _join_seeds(text_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join equal seeds. A benchmark too large to broadcast first screens the texts' seeds, so that few are shuffled."""
    if fits_broadcast(item_seeds):
        return text_seeds.join(broadcast(item_seeds), "seed")
    screened = narrowed(
        text_seeds.filter("seed IS NOT NULL"),
        item_seeds.select("seed"),
        item_seeds.count(),
    )
    return skew_aware_join(
        materialize(screened), item_seeds, ["seed"], ["key", "at"], "inner"
    )


def _verify_overlaps(stretches: DataFrame) -> DataFrame:
    """Compare the ``wanted`` words with those from ``start`` on, and measure from the first good window to the last."""
    equal = "zip_with(wanted, slice(words, start + 1, size(wanted)), (one, other) -> one = other)"
    windows = "transform(equal, (_, at) -> named_struct('at', at, 'equal', slice(equal, at + 1, width)))"
    is_good = "size(window.equal) = width AND size(array_remove(window.equal, true)) <= allowed"
    compared = stretches.selectExpr(
        "* EXCEPT (wanted, words)", f"array_compact({equal}) AS equal"
    )
    # The generator keeps the filter below from repeating the comparison.
    judged = compared.selectExpr(
        "*", f"explode(array(filter({windows}, window -> {is_good}).at)) AS good"
    )
    return judged.filter("size(good) > 0").selectExpr(
        "key",
        "item",
        "item_id",
        "start + good[0] AS first_word",
        "start + array_max(good) + width AS end_word",
        "size(array_remove(slice(equal, good[0] + 1, array_max(good) + width - good[0]), false)) AS matched_words",
    )
