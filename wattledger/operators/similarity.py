"""Exact nearest-neighbour search for each record in every other period, without an all-pairs comparison.

A record's feature vector concatenates TF-IDF weighted character n-grams of its name, one-hot encoded
categories, and scaled amounts. Vectors are compared by cosine similarity.

Records are stored in an inverted index, with one posting list for each name term and each subset of
categories that could be sufficient for a match. A candidate pair is generated from the list for its rarest
shared term and all its shared categories, where its similarity has a tight upper bound (as in Anastasiu and
Karypis, 2014). Most records keep their name and categories across periods, so they are indexed only once,
as a `history`. The posting lists for one set of category values form a block (`shelf`). Blocks and their
members' vectors are partitioned into buckets (`lot`), and are split by term only if too large for one bucket.
History pairs whose bound reaches the threshold are scored within the bucket's task, which emits only those
that may contain a best match.

Hot (`crowded`) posting lists are searched by period instead. Each search first scores one record from the
list with the highest bound, then expands only candidates that could beat its current best match. A long list
is expanded as a tree of cells that group records with similar amounts, each with its own upper bound.
Candidates are never capped or sampled.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from wattledger.functions import named
from wattledger.functions.aggregates import only_value
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.joins import (
    attach,
    broadcast_if_small,
    over_all_cores,
    stack,
    with_group_values,
)
from wattledger.operators.name_vectors import name_cosine_similarity, vectorize_names
from wattledger.operators.ordered import number_rows
from wattledger.operators.pair_scoring import (
    SCORE_TOLERANCE,
    PAIR_SCHEMA,
    find_similar_pairs,
)
from wattledger.scratch import materialize, materialize_with_metrics

PARTS_PER_CELL = 16
# One pair of histories covers all pairs of their periods, so the number of leaders allowed in a short
# posting list grows, within these limits, with the square of the average number of repeats per history.
SHORT_LIST_LIMITS = (4, 2048)
HISTORIES_PER_SQUARED_REPEAT = 64
# Treat longer lists as short too if their total pair count is at most this multiple of the short lists' total.
LONGER_LIST_ALLOWANCE = 8
POSTINGS_PER_LOT = 100_000
# Estimated number of posting lists per history in a block. Used only to size the buckets.
LISTS_PER_INDEX_ENTRY = 16

_SEARCH_KEYS = ["variant", "match_period"]
_POSTING_LIST_KEYS = ["list", "match_period"]
_Z_ORDER_BITS = 56
_BEST_MATCH_AGGREGATES = {
    "match": "min_by(match, struct(-similarity, match))",
    "similarity": "max(similarity)",
}


@dataclass(frozen=True)
class RecordLayout:
    """The columns of a record's feature vector, and the weight (L2 norm) of each feature group.

    The `amounts` must already be scaled to [0, 1].
    """

    name: str
    name_weight: float
    categories: Mapping[str, float]
    amounts: Sequence[str]
    gram_sizes: tuple[int, int] = (2, 10)


def most_similar_by_period(
    records: DataFrame, record: str, period: str, layout: RecordLayout, threshold: float
) -> DataFrame:
    """Return each record's nearest neighbour in every other period, if its similarity is at least `threshold`.

    Output columns are `record`, `match_period`, `match` and `similarity` (rounded to six decimals). Ties go to
    the smallest id. Null is treated as its own category, and a name too short for any n-gram contributes nothing.
    """
    search = SimilaritySearch(records, record, period, layout, threshold)
    return search.matches().withColumnRenamed("record", record)


def _rounded(similarity: str) -> str:
    return f"(rint(({similarity}) * 1e6) / 1e6)"


def _total(terms) -> str:
    return f"({' + '.join(['0D', *terms])})"


class SimilaritySearch:
    """A single run of `most_similar_by_period`. After the run, `comparisons` is the number of pairs scored.

    A variant represents the records in one period that have identical vectors. A history groups variants with
    the same name and categories, at most one per period. A filing assigns either to a block, and a posting to
    a posting list. A candidate (lead) is a posting list, or a cell of one, that may contain a variant's match:
    `bound` is its similarity upper bound and `match` is its smallest id.
    """

    def __init__(
        self,
        records: DataFrame,
        record: str,
        period: str,
        layout: RecordLayout,
        threshold: float,
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"A threshold lies above 0 and is at most 1, unlike {threshold}"
            )
        self.layout = layout
        self.threshold = threshold
        self._best = None
        self._scored = []
        self.traits = {
            f"trait_{i}": weight**2
            for i, weight in enumerate(layout.categories.values())
        }
        self.amounts = [f"amount_{i}" for i in range(len(layout.amounts))]
        self.vector = ["period", "name", *self.traits, *self.amounts]
        traits = (
            xxhash64(isnull(category), category) for category in layout.categories
        )
        features = records.select(
            record, period, layout.name, *traits, *layout.amounts
        ).toDF("record", *self.vector)
        self.records = materialize(features, "records")
        self.variants = materialize(self._variants(), "variants")

    @property
    def comparisons(self) -> int:
        scored_dfs = self._scored if self._best is None else [*self._scored, self._best]
        return sum(
            pairs.selectExpr("coalesce(sum(scored), 0)").first()[0]
            for pairs in scored_dfs
        )

    def matches(self) -> DataFrame:
        histories = materialize(self._histories(), "histories")
        filings = self._filings(histories, "history", "periods", "need")
        postings = self._wide_shelf_postings(filings)
        hot_lists = broadcast_if_small(
            materialize(self._crowded_lists(postings), "crowded_lists")
        )
        has_hot_lists = not hot_lists.isEmpty()
        hot_postings = (
            attach(postings, hot_lists, ["list"], "left_semi")
            if has_hot_lists
            else postings.limit(0)
        )
        hot_ids = hot_postings.groupBy("history").agg(
            *named(crowded="collect_list(list)")
        )
        pairs = self._paired(
            histories.join(hot_ids, "history", "left"),
            self._entries(histories, filings, hot_lists),
        )
        best = self._best_of_pairs(histories, pairs)
        if has_hot_lists:
            query_exprs = [
                "name",
                "weights",
                "tails",
                "base",
                *self.traits,
                "inline(variants)",
            ]
            queries = materialize(
                histories.join(hot_ids, "history").selectExpr(*query_exprs),
                "crowded_variants",
            )
            resolved, provisional = (
                attach(best, queries, ["variant"], how)
                for how in ("left_anti", "left_semi")
            )
            best = stack([resolved, self._searched(queries, hot_lists, provisional)])

        record_variants = attach(
            self.records, self.variants.select("variant", *self.vector), self.vector
        )
        provisional = attach(
            record_variants,
            best.filter(col("similarity") >= self.threshold),
            ["variant"],
            "inner",
        )
        return provisional.select("record", "match_period", "match", "similarity")

    def _variants(self) -> DataFrame:
        """Deduplicate records into variants, with `history`, squared norm `size`, and `base` (`size` without amounts)."""
        distinct = self.records.groupBy(*self.vector).agg(
            F.min("record").alias("variant")
        )
        variants = with_group_values(
            distinct, ["period", "name", *self.traits], foremost="min(variant)"
        )
        history = xxhash64(
            isnull("name"), "name", *self.traits, nullif("variant", "foremost")
        )
        has_ngrams = f"length(name) >= {min(self.layout.gram_sizes)}"
        base = f"IF({has_ngrams}, {self.layout.name_weight**2}D, 0D) + {sum(self.traits.values())}D"
        squared_norm = (
            f"{base} + {_total(f'{amount} * {amount}' for amount in self.amounts)}"
        )
        return variants.select(
            "variant",
            *self.vector,
            *named(history=history, base=base, size=squared_norm),
        )

    def _histories(self) -> DataFrame:
        """Return each history with its `variants`, their maximum `size`, its name vector and its pruning factor `need`.

        Solving `_ceiling` for the threshold shows that a variant can match only if the squared dot product of
        the name and category features is at least `need` times the other variant's `base`.
        """
        variants = collect_list(struct("variant", "period", "size", *self.amounts))
        histories = self.variants.groupBy("history", "name", "base", *self.traits).agg(
            *named(variants=variants, periods="count(*)", size="max(size)")
        )
        unrounded_threshold = max(self.threshold - 1e-6, 0)
        with_bounds = histories.withColumn(
            "need", col("base") - col("size") * (1 - unrounded_threshold**2)
        )
        return attach(
            with_bounds,
            vectorize_names(self.records, "name", *self.layout.gram_sizes),
            ["name"],
        )

    def _wide_shelf_postings(self, filings: DataFrame) -> DataFrame:
        """Return the postings of blocks with enough histories to contain a hot list.

        A history is a leader (`leads`) in a list if it could match a copy of itself there. Every matching pair has one.
        """
        size_limit = SHORT_LIST_LIMITS[1] // LONGER_LIST_ALLOWANCE
        large_blocks = materialize(
            filings.groupBy("shelf").count().filter(col("count") > size_limit),
            "wide_shelves",
        )
        postings = self._postings(
            filings.join(broadcast_if_small(large_blocks), "shelf", "left_semi")
        )
        max_dot = (
            f"{self.layout.name_weight**2}D * tail * tail + agreed + {SCORE_TOLERANCE}"
        )
        return postings.withColumn("leads", expr(f"pow({max_dot}, 2) >= need * base"))

    @staticmethod
    def _crowded_lists(postings: DataFrame) -> DataFrame:
        """Select hot lists, which have too many pairs. A variant's per-period search costs as much as thousands of pairs."""
        lower_limit, upper_limit = SHORT_LIST_LIMITS
        sizes = named(
            histories="count(*)", leaders="count_if(leads)", repeats="avg(periods) - 1"
        )
        size_checks = named(
            pairs="leaders * histories",
            is_long=f"histories > {lower_limit} AND leaders > {HISTORIES_PER_SQUARED_REPEAT} * repeats * repeats",
            is_huge=f"leaders * histories > {upper_limit**2} OR histories > {POSTINGS_PER_LOT}",
        )
        lists = (
            postings.groupBy("list")
            .agg(*sizes)
            .filter("histories > 1")
            .select("list", *size_checks)
        )
        totals = (
            f"coalesce(sum(pairs) FILTER (WHERE {cond} AND NOT is_huge), 0)"
            for cond in ("is_long", "!is_long")
        )
        lists, (long_pairs, short_pairs) = materialize_with_metrics(
            lists, "lists", *totals
        )
        is_hot = (
            "is_huge"
            if long_pairs <= LONGER_LIST_ALLOWANCE * short_pairs
            else "is_huge OR is_long"
        )
        return lists.filter(is_hot).select("list")

    def _family(self, histories: DataFrame) -> Column:
        """Build a block's `family` key from the top-weighted category and its highest-cardinality remaining one."""
        cardinality = histories.agg(
            count("*"),
            *(approx_count_distinct(name).alias(name) for name in self.traits),
        )
        by_weight = sorted(self.traits, key=self.traits.get, reverse=True)
        by_cardinality = sorted(
            by_weight[1:], key=cardinality.first().asDict().get, reverse=True
        )

        def hash_first_blocking_trait(traits: Sequence[str]) -> Column:
            hashes = (
                expr(f"IF(free_{name} IS NULL, xxhash64('{name}', {name}), NULL)")
                for name in traits
            )
            return coalesce(*hashes, lit(0))

        return xxhash64(
            hash_first_blocking_trait(by_weight[:1]),
            hash_first_blocking_trait(by_cardinality),
        )

    def _entries(
        self, histories: DataFrame, filings: DataFrame, crowded: DataFrame
    ) -> DataFrame:
        """Partition blocks into buckets of bounded size, and collect each history's `entries` per bucket (`lot`).

        Blocks in a family are co-located, so each history is shuffled to few buckets. Small families share a
        bucket. A family too large for a dedicated bucket is split by term into `slices`, excluding its hot lists.
        """
        filings = filings.withColumn("family", self._family(histories))
        shared_limit = POSTINGS_PER_LOT / LISTS_PER_INDEX_ENTRY
        split_limit = POSTINGS_PER_LOT / 2
        sizes = (f"coalesce({agg}(count), 0)" for agg in ("sum", "max"))
        families, (total, largest) = materialize_with_metrics(
            filings.groupBy("family").count(), "list_families", *sizes
        )
        num_buckets = max(
            int(total / shared_limit) + 1,
            histories.sparkSession.sparkContext.defaultParallelism,
        )
        large_families = broadcast_if_small(
            families.filter(col("count") > shared_limit)
        )
        filings = filings.join(large_families, "family", "left").fillna(0, "count")

        entry_cols = ["history", "shelf", "agreed"]
        bucket = f"IF(count > 0, family, pmod(family, {num_buckets})) AS lot"
        bucketed = filings.filter(col("count") <= split_limit).selectExpr(
            *entry_cols, "1L AS slices", "0L AS slice", bucket
        )
        if largest > split_limit:
            short = self._postings(filings.filter(col("count") > split_limit)).join(
                crowded, "list", "left_anti"
            )
            splits = materialize(
                short.groupBy("family").agg(
                    *named(slices=f"ceil(count(*) / {split_limit}D)")
                ),
                "slices",
            )
            sliced = short.join(broadcast_if_small(splits), "family").withColumn(
                "slice", pmod("term", "slices")
            )
            sliced = sliced.selectExpr(
                *entry_cols, "slices", "slice", "xxhash64(family, slice) AS lot"
            )
            bucketed = stack([bucketed, sliced.distinct()])
        entries = named(entries="collect_list(struct(shelf, agreed, slices, slice))")
        return (
            over_all_cores(bucketed, "history").groupBy("history", "lot").agg(*entries)
        )

    def _paired(self, histories: DataFrame, entries: DataFrame) -> DataFrame:
        """Return candidate (`history`, `other`) pairs from short lists, with their name and category dot product."""
        name_sq_weight = self.layout.name_weight**2
        trait_sq_weights = self.traits

        def score_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from find_similar_pairs(
                pa.Table.from_batches(batches), name_sq_weight, trait_sq_weights
            )

        name_cols = named(
            spelling="xxhash64(name)",
            terms="coalesce(map_keys(weights), array())",
            weights="coalesce(map_values(weights), array())",
            tails="coalesce(tails.tail, array())",
        )
        vectors = histories.select(
            "history", "base", "need", "crowded", "variants", *self.traits, *name_cols
        )
        buckets = over_all_cores(entries.join(vectors, "history"), "lot").groupBy("lot")
        pairs = materialize(
            buckets.applyInArrow(score_bucket, PAIR_SCHEMA), "history_pairs"
        )
        self._scored = [pairs]
        return (
            pairs.filter("scored IS NULL")
            .groupBy("history", "other")
            .agg(*named(shared="max(shared)"))
        )

    def _best_of_pairs(self, histories: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return each variant's best match per period from its own history and the histories paired with it."""
        symmetric_pairs = pairs.selectExpr(
            "stack(2, history, other, other, history) AS (history, other)", "shared"
        )
        self_pairs = histories.selectExpr(
            "history", "history AS other", "base AS shared"
        )
        variants = histories.selectExpr("history", "variants AS a")
        candidates = attach(
            stack([symmetric_pairs, self_pairs]),
            variants.toDF("other", "b"),
            ["other"],
            "inner",
        )
        scored = (
            over_all_cores(candidates, "history")
            .join(variants, "history")
            .withColumn("a", explode("a"))
            .withColumn("b", explode("b"))
            .filter("a.period != b.period")
            .selectExpr(
                "history",
                "a.variant",
                "b.period AS match_period",
                "b.variant AS match",
                self._similarity(),
            )
        )
        self._scored.append(scored.selectExpr("1L AS scored"))
        grouped = scored.filter(col("similarity") >= self.threshold).groupBy(
            "history", *_SEARCH_KEYS
        )
        return materialize(
            grouped.agg(*named(**_BEST_MATCH_AGGREGATES)).drop("history"),
            "paired_matches",
        )

    def _agreements(self) -> list[str]:
        return [
            f"IF(a.{trait} = b.{trait}, {weight}D, 0D)"
            for trait, weight in self.traits.items()
        ]

    def _with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add `shared`, the dot product of the name and category features of `a` and `b`."""
        # Skip the term-by-term comparison for identical names.
        is_same_name = expr("a.name = b.name AND a.weights IS NOT NULL")
        name_score = when(is_same_name, 1.0).otherwise(
            name_cosine_similarity(col("a.weights"), col("b.weights"))
        )
        shared = _total([f"{self.layout.name_weight**2}D * names", *self._agreements()])
        return pairs.withColumn("names", name_score).withColumn("shared", expr(shared))

    def _similarity(self) -> str:
        dot = _total(
            ["shared", *(f"a.{amount} * b.{amount}" for amount in self.amounts)]
        )
        return f"{_rounded(f'try_divide({dot}, sqrt(a.size * b.size))')} AS similarity"

    def _searched(
        self, queries: DataFrame, crowded: DataFrame, best: DataFrame
    ) -> DataFrame:
        """Update the `best` matches of the query variants with a branch-and-bound search of their hot lists."""
        postings = self._postings(
            self._filings(
                over_all_cores(queries, "variant"), "variant", "period", *self.amounts
            )
        )
        postings = materialize(
            attach(postings, crowded, ["list"], "left_semi"), "postings"
        )
        index = postings.withColumnRenamed("period", "match_period")
        roots = self._cells(index, _POSTING_LIST_KEYS).withColumn(
            "cell", lit(0).cast("bigint")
        )
        joined = attach(
            over_all_cores(postings, "variant"), roots, ["list"], "inner"
        ).filter("period != match_period")
        frontier = materialize(self._bounded(joined), "leads")
        best = self._improved(
            queries, best, top_per_key(frontier, _SEARCH_KEYS, desc("bound"), "match")
        )

        frontier, (max_size,) = materialize_with_metrics(
            self._able_to_beat(frontier, best), "leads", "coalesce(max(members), 0)"
        )
        cells = self._trees(index, frontier, max_size) if max_size else None
        while max_size:
            parents = frontier.withColumnRenamed("cell", "parent").drop(
                "members", "match", "bound"
            )
            children = self._able_to_beat(
                self._bounded(
                    attach(parents, cells, [*_POSTING_LIST_KEYS, "parent"], "inner")
                ),
                best,
            )
            if max_size <= PARTS_PER_CELL:
                # These children are leaves (single variants), so there is nothing to expand or materialize.
                best = self._improved(queries, best, children)
                break
            max_size_sql = "coalesce(max(members) FILTER (WHERE members > 1), 0)"
            children, (max_size,) = materialize_with_metrics(
                children, "leads", max_size_sql
            )
            best = self._improved(queries, best, children)
            frontier = self._able_to_beat(children.filter("members > 1"), best)
        return best

    def _filings(self, vectors: DataFrame, *columns: str) -> DataFrame:
        """Assign variants or histories to each block (`shelf`) where they could match, with its weight `agreed`."""

        def build_block_struct(mask: tuple[bool, ...]) -> str:
            key_traits = {
                trait: weight
                for (trait, weight), in_key in zip(self.traits.items(), mask)
                if in_key
            }
            key = ", ".join([f"'{' '.join(key_traits)}'", *key_traits])
            non_key_fields = (
                f", IF({trait in key_traits}, NULL, {trait}) AS free_{trait}"
                for trait in self.traits
            )
            return f"struct(xxhash64({key}) AS shelf, {sum(key_traits.values())}D AS agreed{''.join(non_key_fields)})"

        blocks = ", ".join(
            map(build_block_struct, product((True, False), repeat=len(self.traits)))
        )
        assignments = vectors.selectExpr(
            *columns, "base", "size", *self.traits, "tails", f"inline(array({blocks}))"
        )
        return assignments.filter(f"{self._can_match('1D')} OR {self._can_match('0D')}")

    def _postings(self, filings: DataFrame) -> DataFrame:
        """Explode block assignments into one row per posting `list` in which they could match.

        A zero-weight sentinel term is appended to each to cover pairs whose names share no terms.
        """
        tails = "array_append(coalesce(tails, array()), struct(0L AS term, 0D AS tail))"
        terms = filings.selectExpr(
            *filings.drop("tails").columns, f"inline_outer({tails})"
        )
        return terms.filter(self._can_match("tail")).withColumn(
            "list", expr("shelf ^ term")
        )

    def _can_match(self, tail: str) -> str:
        min_base = f"(IF({tail} > 0, {self.layout.name_weight**2}D, 0D) + {sum(self.traits.values())}D)"
        upper_bound = self._ceiling(
            f"{self.layout.name_weight**2}D * {tail} + agreed", min_base
        )
        return f"{_rounded(f'{upper_bound} + {SCORE_TOLERANCE}')} >= {self.threshold}D"

    @staticmethod
    def _ceiling(shared: str, other_base: str) -> str:
        """Return SQL for a cosine upper bound from the name and category dot product, for any candidate amounts."""
        return f"sqrt(try_divide(zeroifnull(try_divide(pow({shared}, 2), {other_base})) + size - base, size))"

    def _cells(self, postings: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
        """Summarize each group of postings by its midpoint vector and the sine of its angular radius (`spread`)."""
        extents = {
            **{
                f"middle_{amount}": f"(max({amount}) + min({amount})) / 2"
                for amount in self.amounts
            },
            "reach": _total(
                f"pow((max({amount}) - min({amount})) / 2, 2)"
                for amount in self.amounts
            ),
            **{f"common_{trait}": only_value(f"free_{trait}") for trait in self.traits},
        }
        cells = postings.groupBy(*keys).agg(
            *named(
                members="count(*)",
                match="min(variant)",
                top_tail="max(tail)",
                least_base="min(base)",
                **extents,
            )
        )
        sq_norm = f"least_base + {_total(f'pow(middle_{amount}, 2)' for amount in self.amounts)}"
        return cells.select(
            "*",
            *named(
                middle_size=sq_norm,
                spread=f"least(sqrt(try_divide(reach, {sq_norm})), 1)",
            ),
        )

    def _bounded(self, joined: DataFrame) -> DataFrame:
        """Compute upper bounds for postings joined to cells, and keep the candidates that reach the threshold.

        Skip a cell if all its members share an extra category with the variant: a more specific list covers it.
        """
        is_redundant = " OR ".join(
            ["false", *(f"{trait} <=> common_{trait}" for trait in self.traits)]
        )
        shared = f"({self.layout.name_weight**2}D * tail * top_tail + agreed)"
        dot = _total(
            [shared, *(f"{amount} * middle_{amount}" for amount in self.amounts)]
        )
        cosines = named(
            most=self._ceiling(shared, "least_base"),
            cosine=f"try_divide({dot}, sqrt(size * middle_size))",
        )
        # The spread limits how much closer in angle to the variant a cell member can be than the midpoint is.
        cone_bound = """IF(cosine >= most * sqrt(1 - spread * spread), most,
            cosine * sqrt(1 - spread * spread) + sqrt(most * most - cosine * cosine) * spread)"""
        candidates = joined.filter(f"NOT ({is_redundant})").select("*", *cosines)
        return candidates.selectExpr(
            *("variant", "size", "base", *self.traits, *self.amounts, "tail", "agreed"),
            *(
                *_POSTING_LIST_KEYS,
                "cell",
                "members",
                "match",
                f"{_rounded(f'{cone_bound} + {SCORE_TOLERANCE}')} AS bound",
            ),
        ).filter(col("bound") >= self.threshold)

    @staticmethod
    def _able_to_beat(candidates: DataFrame, best: DataFrame) -> DataFrame:
        current_best = best.selectExpr(
            *_SEARCH_KEYS, "similarity AS held", "match AS holder"
        )
        can_improve = "bound > held OR bound = held AND match < holder"
        return (
            attach(candidates, current_best, _SEARCH_KEYS, "inner")
            .filter(can_improve)
            .drop("held", "holder")
        )

    def _improved(
        self, queries: DataFrame, best: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Compute the exact similarity of each candidate's `match`, and keep the best per variant and period."""
        vector = struct("name", "weights", "size", *self.traits, *self.amounts)
        vectors = queries.select("variant", vector.alias("a"))
        pairs = over_all_cores(
            candidates.select(*_SEARCH_KEYS, "match"), *_SEARCH_KEYS
        ).distinct()
        pairs = attach(
            attach(pairs, vectors, ["variant"]), vectors.toDF("match", "b"), ["match"]
        )
        scored = self._with_shared(pairs).selectExpr(
            *_SEARCH_KEYS, "match", self._similarity(), "1L AS scored"
        )
        updated = (
            stack([best, scored])
            .groupBy(*_SEARCH_KEYS)
            .agg(*named(**_BEST_MATCH_AGGREGATES, scored="sum(scored)"))
        )
        self._best = materialize(updated, "best_matches")
        return self._best

    def _trees(
        self, postings: DataFrame, candidates: DataFrame, max_size: int
    ) -> DataFrame:
        """Build a tree of cells for each candidate posting list, with single variants as leaves.

        Long lists are sorted along a Z-order curve, so contiguous ranges hold nearby vectors. The root
        `cell` is 0.
        """
        lengths = candidates.selectExpr(
            *_POSTING_LIST_KEYS, "members AS length"
        ).distinct()
        members = attach(postings, lengths, _POSTING_LIST_KEYS, "inner")
        is_long = col("length") > PARTS_PER_CELL
        assigned = members.filter(~is_long).selectExpr(
            "*", "0L AS parent", "xxhash64(variant) AS cell"
        )
        if max_size > PARTS_PER_CELL:
            with_z_order = members.filter(is_long).withColumn(
                "curve", _z_order(["tail", *self.amounts])
            )
            numbered = number_rows(
                with_z_order,
                _POSTING_LIST_KEYS,
                ["curve", "tail", *self.amounts, "variant"],
                "number",
            )
            spans = [
                span
                for power in range(max_size.bit_length())
                if (span := PARTS_PER_CELL**power) < max_size
            ]
            levels = numbered.withColumn(
                "span", explode(lit(spans).cast("array<bigint>"))
            ).filter("span < length")

            def build_cell_id(span: str) -> str:
                return f"IF({span} < length, xxhash64({span}, (number - 1) DIV ({span})), 0L)"

            nested = levels.select(
                "*",
                *named(
                    parent=build_cell_id(f"span * {PARTS_PER_CELL}"),
                    cell=build_cell_id("span"),
                ),
            )
            assigned = stack([assigned, nested])
        return materialize(
            self._cells(assigned, [*_POSTING_LIST_KEYS, "parent", "cell"]), "cells"
        )


def _z_order(coordinates: Sequence[str]) -> Column:
    """Compute a Z-order key by interleaving the leading bits of columns with values in [0, 1]."""
    bits = [(depth, axis) for depth in range(1, 17) for axis in coordinates][
        :_Z_ORDER_BITS
    ]
    bit_exprs = (
        f"shiftleft(least(floor({axis} * {2**depth}), {2**depth - 1}) & 1, {shift})"
        for shift, (depth, axis) in enumerate(reversed(bits))
    )
    return expr(" | ".join(bit_exprs))
