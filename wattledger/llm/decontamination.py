"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed."""

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattledger.functions import named
from wattledger.llm.documents import (
    document_key,
    text_or_empty,
    window_starts,
    join_document_results,
    exclude_documents,
)
from wattledger.llm.execution import fits_broadcast, store
from wattledger.operators.bloom import probably_among
from wattledger.operators.joins import attach

SPARK_HASH_SEED = 42
# Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so each letter is a separate token.
UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
# The most common letters are listed first purely for performance.
TOKEN_PATTERN = rf"[a-zA-Zà-ö[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]++|\p{{L}}\p{{M}}*+|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"
# English words that are capitalised at the start of a sentence or question and must not be treated as names.
SENTENCE_STARTERS = """a an the this that these those each every all some there it he she they we you his her their
    and but or if then so as after before at by for from in of on to with
    how what when where which who whom whose why is are was were do does did can could would should
    add calculate choose compute define describe explain find give list name show solve suppose write""".split()
# English words for numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
# Units of currency, proportion, length, mass, volume, time and speed.
UNITS = """$ € £ ¥ dollar dollars cent cents euro euros yen % percent ° degree degrees
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph""".split()
# Templates encode slots with these type codes and each ordinary word with a 64-bit hash.
SLOTS = NUMBER, UNIT, NAME = 1, 2, 3
# A window's initial lookup key (its anchor) is its longest n-gram of these widths that contains no name.
ANCHOR_WIDTHS = (1, 2, 4)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add a `contaminated` flag to each document. `options` are passed to `benchmark_matches`.

    Also adds `n_items`, plus the `item_id`, `matched_tokens` and `reparameterised` flag of the item with
    the most matched tokens. Ties are broken by the highest item id. For clean documents these columns
    are 0, null, 0 and false, respectively.
    """
    matches_by_doc = benchmark_matches(docs, benchmark, **options).groupBy("doc")
    summary = matches_by_doc.agg(
        *named(
            n_items="count(*)",
            best="max(struct(matched_tokens, item_id, reparameterised))",
        )
    )

    def build_result_columns(match: Column) -> dict[str, Column]:
        return {
            "contaminated": match.isNotNull(),
            "n_items": coalesce(match["n_items"], lit(0)),
            "item_id": match["best"]["item_id"],
            "matched_tokens": coalesce(match["best"]["matched_tokens"], lit(0)),
            "reparameterised": coalesce(match["best"]["reparameterised"], lit(False)),
        }

    return join_document_results(docs, summary, build_result_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents found by `benchmark_matches` and return the remaining rows unchanged."""
    return exclude_documents(docs, benchmark_matches(docs, benchmark, **options))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_words: int = 4,
) -> DataFrame:
    """Return the (`doc`, `item_id`) pairs where a document matches a whole item or at least `min_tokens` of its tokens.

    Both texts are normalised to templates: they are case-folded, punctuation is removed, and numbers and
    units become typed slots. Capitalised words in an item become name slots, which match any document word
    regardless of case. Sliding windows over the templates are joined on their hash. Windows that match at
    the same offset form an alignment, which is valid only if its slots are filled consistently: a value
    repeated in the item must be repeated in the document, and distinct names must stay distinct.

    An item shorter than `window` is matched in full, even if it has only one token. An alignment with fewer
    than `min_words` ordinary words could match any table or list of names, so its windows must also match
    on slot values. Windows that match exactly, or have at least `min_words` ordinary words themselves, are
    also validated separately from the rest, so that a spurious adjacent match cannot invalidate them. Items
    with no tokens never match. Duplicate items count once, and a null `item_id` is reported as null.
    """
    if not 1 <= window <= 62:
        raise ValueError("A window has from 1 to 62 tokens")
    index = store(_item_windows(benchmark, window), "benchmark_windows")
    row_bytes = "100 + 32 * width + 2 * octet_length(concat_ws('', wanted, item_id))"
    anchor_widths, index_bytes = index.selectExpr(
        "collect_set(span)", f"coalesce(sum({row_bytes}), 0)"
    ).first()

    doc_anchors = _hash_anchors(
        _build_templates(docs.select(document_key().alias("doc"), "text")),
        anchor_widths or [1],
    )
    window_layouts = index.select("anchor", "lead", "width", "names").distinct()
    if fits_broadcast(index_bytes):
        hits = _hash_candidate_windows(
            doc_anchors.join(broadcast(window_layouts), "anchor"), window
        ).join(broadcast(index), "hash")
    else:
        # Reduce the shuffle by Bloom-filtering the anchors and keeping only the tokens around each one.
        candidates = _slice_anchor_context(
            probably_among(doc_anchors, index, "anchor"), window
        )
        hits = attach(
            _hash_candidate_windows(
                attach(candidates, window_layouts, ["anchor"], "inner"), window
            ),
            index,
            ["hash"],
            "inner",
        )
    return store(_consistent_matches(hits, min_tokens, min_words), "benchmark_matches")


def _casefold(token: Column) -> Column:
    return replace(lower(token), lit("ß"), lit("ss"))


def _hash_words(words: list[str]) -> list[int]:
    return [
        int.from_bytes(xxhash.xxh64_digest(word.encode(), SPARK_HASH_SEED), signed=True)
        for word in words
    ]


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace `text` with its `tokens` and a `template` of slot codes and case-folded word hashes."""

    def encode_token(token: Column, token_hash: Column) -> Column:
        slot_type = when(token_hash.isin(_hash_words(UNITS)), UNIT).otherwise(NUMBER)
        is_slot_word = token_hash.isin(_hash_words(NUMBER_WORDS + UNITS))
        return (
            when((token < ":") & (token >= "0"), NUMBER)
            .when(is_slot_word, slot_type)
            .otherwise(token_hash)
        )

    tokenised = texts.withColumn(
        "tokens", regexp_extract_all(text_or_empty(), lit(TOKEN_PATTERN), 0)
    ).drop("text")
    hashes = transform("tokens", lambda token: xxhash64(_casefold(token)))
    return tokenised.withColumn("template", zip_with("tokens", hashes, encode_token))


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per item window, with its `hash`, name-slot bitmask (`names`) and lookup key (`anchor`).

    The anchor is the hash of `span` tokens starting at offset `lead` in the window. Longer words are
    preferred because they are rarer. Name detection is skipped for items with no lowercase word, and
    windows that contain only names are matched by value.
    """
    items = _build_templates(
        benchmark.select(
            "item_id", "text", xxhash64("item_id", "text").alias("item")
        ).distinct()
    )
    is_name = f"""shows_names AND kind NOT IN ({NUMBER}, {UNIT}, {", ".join(map(str, _hash_words(SENTENCE_STARTERS)))})
        AND left(token, 1) != left(lower(token), 1) AND token != upper(token)"""
    items = items.selectExpr(
        "*",
        "exists(tokens, word -> word = lower(word) AND word != upper(word)) AS shows_names",
    )
    with_starts = items.selectExpr(
        "*", "size(tokens) AS length", f"least(size(tokens), {window}) AS width"
    ).selectExpr(
        "*", "explode(if(length > 0, sequence(0, length - width), NULL)) AS place"
    )
    windows = with_starts.withColumns(
        {
            name: expr(f"slice({name}, place + 1, width)")
            for name in ("tokens", "template")
        }
    )
    with_name_slots = windows.withColumn(
        "kinds",
        expr(
            f"zip_with(tokens, template, (token, kind) -> if({is_name}, {NAME}, kind))"
        ),
    )
    patterns = with_name_slots.withColumn(
        "sought", expr(f"if(forall(kinds, kind -> kind = {NAME}), template, kinds)")
    )
    anchor_candidates = f"""flatten(transform(array{ANCHOR_WIDTHS}, span -> transform(sought, (kind, lead) -> if(
        lead + span <= width AND NOT array_contains(slice(sought, lead + 1, span), {NAME}),
        struct(span, length(concat_ws('', slice(tokens, lead + 1, span))) AS letters, lead), NULL))))"""
    return patterns.selectExpr(
        "*", f"inline(array(array_max({anchor_candidates})))"
    ).select(
        *("item", "item_id", "length", "width", "place", "kinds", "span", "lead"),
        transform("tokens", _casefold).alias("wanted"),
        *named(
            anchor="xxhash64(slice(sought, lead + 1, span))",
            names=f"aggregate(reverse(sought), 0L, (bits, kind) -> 2 * bits + int(kind = {NAME}))",
            hash="xxhash64(sought)",
        ),
    )


def _hash_anchors(corpus: DataFrame, anchor_widths: list[int]) -> DataFrame:
    """Return one row per template n-gram of the given widths, with its hash (`anchor`) and start position (`at`)."""
    hashes = (
        xxhash64(*(get("template", col("at") + offset) for offset in range(width)))
        for width in anchor_widths
    )
    with_starts = corpus.select(
        "*", *named(at=explode(window_starts(size("template"), 1)), skipped=lit(0))
    )
    return with_starts.withColumn("anchor", explode(array(*hashes)))


def _slice_anchor_context(anchors: DataFrame, radius: int) -> DataFrame:
    """Keep only the tokens within `radius` of each anchor, recording the number of dropped leading tokens in `skipped`."""
    context_columns = {
        name: F.slice(name, col("skipped") + 1, 2 * radius)
        for name in ("template", "tokens")
    }
    return anchors.withColumn(
        "skipped", expr(f"greatest(at - {radius}, 0)")
    ).withColumns(context_columns)


def _hash_candidate_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Hash the window around each anchor with the item's name slots masked, and return its tokens as `seen`."""
    token_exprs = (
        f"""CASE WHEN {offset} >= width THEN NULL
            WHEN getbit(names, {offset}) = 1 AND get(template, start - skipped + {offset}) != {NUMBER} THEN {NAME}L
            ELSE get(template, start - skipped + {offset}) END"""
        for offset in range(window)
    )
    window_columns = named(
        hash=f"xxhash64({', '.join(token_exprs)})",
        seen="slice(tokens, start - skipped + 1, width)",
    )
    return (
        candidates.withColumn("start", expr("at - lead"))
        .filter("start >= 0")
        .select("doc", "start", *window_columns)
    )


def _consistent_matches(hits: DataFrame, min_tokens: int, min_words: int) -> DataFrame:
    """Verify hash hits, group them into alignments, and return the pairs with enough consistently matched tokens.

    The size of each alignment is bounded by the length of its item.
    """
    pair_keys = ["doc", "item", "item_id", "length"]
    token = "struct(place + i AS place, kind, wanted[i] AS wanted, seen[i] AS seen)"
    paired = hits.withColumn("seen", transform("seen", _casefold)).selectExpr(
        *pair_keys,
        "start - place AS offset",
        f"transform(kinds, (kind, i) -> {token}) AS tokens",
    )
    has_min_words = f"size(filter(tokens, t -> t.kind NOT IN {SLOTS})) >= {min_words}"
    is_match = f"forall(tokens, t -> t.wanted = t.seen OR t.kind IN {SLOTS})"
    is_strong_match = (
        f"{has_min_words} OR forall(tokens, t -> t.wanted = t.seen) AS is_firm"
    )
    windows = paired.selectExpr("*", is_strong_match)
    tokens = windows.selectExpr(
        *pair_keys,
        "offset",
        "is_firm",
        f"explode(if({is_match}, tokens, NULL)) AS token",
    )
    tokens_by_offset = tokens.groupBy(*pair_keys, "offset").agg(
        *named(
            tokens="collect_set(token)",
            firm="collect_set(token) FILTER (WHERE is_firm)",
        )
    )
    alignments = tokens_by_offset.selectExpr(
        *pair_keys,
        f"explode(if({has_min_words}, array(tokens, firm), array(firm))) AS tokens",
    )

    def build_consistency_check(kind_predicate: str, key_field: str) -> str:
        slots = f"filter(tokens, t -> t.kind {kind_predicate})"
        value_pairs = f"transform({slots}, t -> t.wanted || ' ' || t.seen)"
        return f"size(array_distinct({slots}.{key_field})) = size(array_distinct({value_pairs}))"

    consistent = alignments.filter(
        build_consistency_check(f"IN {SLOTS}", "wanted")
    ).filter(build_consistency_check(f"= {NAME}", "seen"))
    tokens_by_pair = consistent.select(*pair_keys, inline("tokens")).groupBy(*pair_keys)
    totals = tokens_by_pair.agg(
        *named(
            matched_tokens="size(collect_set(place))",
            reparameterised="bool_or(wanted != seen)",
        )
    )
    return totals.filter(f"matched_tokens >= least(length, {min_tokens})").drop(
        "item", "length"
    )
