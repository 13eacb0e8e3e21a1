import random
import re

import pytest

from tests.llm.corpora import (
    collect_and_check_passthrough,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wattledger.llm import execution
from wattledger.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from wattledger.llm.queries import read_table

# Synthetic benchmark questions.
WORD_PROBLEM_TEMPLATE = "{0} has {2} {4} of apples and gives {3} {4} to {1}. How much more than {1} does {0} have left at the end?"
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM_TEMPLATE.format("Maria", "Tom", 12, 5, "kg")),
    (1, WORD_PROBLEM_TEMPLATE.format("Maria", "Tom", 12, 5, "kg")),
    (2, "Why is the night sky dark?"),
    (3, "Ann met Bob and Ann told Bob that Ann saw Bob at noon"),
    (4, "Add 1 2 3 4 5 6 7 8 9 10 11 12 13"),
    (None, generate_text(77, 20)),
    (5, None),
    (6, "Define photosynthesis briefly."),
    (7, "小明有5个苹果，他给了小红2个。小明还剩几个苹果？"),
    (8, "Factor 91"),
    (9, "?!"),
]
CONTAMINATED_DOCS = {
    10: (WORD_PROBLEM_TEMPLATE.format("Maria", "Tom", 12, 5, "kg"), 1, False),
    11: (
        WORD_PROBLEM_TEMPLATE.format("Jean", "Olga", "1,250.5", "seven", "pounds"),
        1,
        True,
    ),
    12: (
        WORD_PROBLEM_TEMPLATE.format("Maria", "Tom", 12, 5, "kg")
        .upper()
        .replace(" ", "!!\n"),
        1,
        False,
    ),
    13: ("why is the night sky dark", 2, False),
    14: ("Eve met Dan and Eve told Dan that Eve saw Dan at noon", 3, True),
    15: ("Add 1 2 3 4 5 6 7 8 9 10 11 12 13", 4, False),
    16: (" ".join(generate_text(77, 20).split()[4:17]), None, False),
    17: (
        " ".join(
            [
                *generate_text(77, 20).split()[:9],
                "inserted",
                *generate_text(77, 20).split()[9:],
            ]
        ),
        None,
        False,
    ),
    40: ("define photosynthesis, briefly", 6, False),
    41: ("题目：小明有5个苹果，他给了小红2个。小明还剩几个苹果？答案", 7, False),
    42: ("小明有70个苹果，他给了小红8个。小明还剩几个苹果", 7, True),
    43: (WORD_PROBLEM_TEMPLATE.format("Maria", "Tom", 12, 5, "kg").title(), 1, False),
    44: (WORD_PROBLEM_TEMPLATE.format("Jean", "Olga", 3, 1, "tons").lower(), 1, True),
    45: ("FACTOR 91", 8, False),
}
CLEAN_DOCS = {
    20: "Eve met Dan and Sue told Joe that Kim saw Lee at noon",
    21: "Eve met Eve and Eve told Eve that Eve saw Eve at noon",
    22: "Row 9 8 7 6 5 4 3 2 1 20 30 40 50",
    23: " ".join(generate_text(77, 20).split()[4:16]),
    24: "Why is the night sky blue? the end",
    25: "Define photosynthesis at length. Factor 92",
}


@pytest.fixture(scope="module")
def benchmark(frame):
    return with_conflicting_columns(frame("item_id long, text string", BENCHMARK_ITEMS))


@pytest.fixture(scope="module")
def corpus(documents):
    passages = {
        doc_id: case[0] for doc_id, case in CONTAMINATED_DOCS.items()
    } | CLEAN_DOCS
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)}. {passage} {generate_text(doc_id + 50, 40)}",
        )
        for doc_id, passage in passages.items()
    ]
    return documents(
        [
            *rows,
            rows[0],
            (30, f"{generate_text(30, 30_000)} {CONTAMINATED_DOCS[11][0]}"),
            *edge_case_rows(),
        ]
    )


@pytest.mark.parametrize(
    "limit", [execution.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_flags_verbatim_and_reparameterised_items(
    corpus, benchmark, limit, monkeypatch, configure
):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", limit)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = collect_and_check_passthrough(flag_contaminated(corpus, benchmark))
    flagged = {
        row["doc_id"]: (row["item_id"], row["reparameterised"])
        for row in rows
        if row["contaminated"]
    }
    assert flagged == {
        doc_id: case[1:] for doc_id, case in CONTAMINATED_DOCS.items()
    } | {30: (1, True)}
    assert all(row["n_items"] == row["contaminated"] for row in rows)
    assert len(rows) == corpus.count()


def test_literal_words_are_counted_across_full_alignment(documents, frame):
    # Synthetic questions that consist mostly of parameter slots (names, numbers and units).
    weight_template = "{} has {} kg and {} has {} kg. How many kg in all?"
    series_prefix = f"{generate_text(5, 13)} 1 2 3 4 5 6"
    items = [
        (1, weight_template.format("Tom", 5, "Ann", 3)),
        (2, f"{series_prefix} 1"),
        (3, "1 2 3 or 4 5 6 or 7 8 9 or 10 11"),
    ]
    texts = [
        weight_template.format("Tom", 8, "Ann", 9),
        weight_template.format("Eve", 8, "Dan", 9),
        weight_template.format("Eve", 8, "Eve", 9),
        f"{series_prefix} 7",
        "21 22 23 or 24 25 26 or 27 28 29 or 30 31",
    ]
    rows = collect_and_check_passthrough(
        flag_contaminated(
            documents(list(enumerate(texts))), frame("item_id long, text string", items)
        )
    )
    flagged = {
        row["doc_id"]: (row["matched_tokens"], row["reparameterised"])
        for row in rows
        if row["contaminated"]
    }
    assert flagged == {0: (14, True), 1: (14, True), 3: (19, False)}


def test_drop_contaminated_preserves_all_clean_rows(corpus, benchmark):
    retained_ids = [
        row["doc_id"]
        for row in collect_and_check_passthrough(drop_contaminated(corpus, benchmark))
    ]
    assert sorted(retained_ids, key=str) == sorted(
        [*CLEAN_DOCS, *(doc_id for doc_id, _ in edge_case_rows())], key=str
    )


def test_handles_empty_corpus_and_empty_benchmark(documents, corpus, benchmark):
    assert (
        collect_and_check_passthrough(flag_contaminated(documents([]), benchmark)) == []
    )
    assert drop_contaminated(corpus, benchmark.limit(0)).count() == corpus.count()


def test_tied_matches_report_largest_item_id(documents, frame):
    items_df = frame(
        "item_id long, text string",
        [
            (3, generate_text(1, 15)),
            (8, generate_text(2, 15)),
            (None, generate_text(3, 15)),
        ],
    )
    (row,) = collect_and_check_passthrough(
        flag_contaminated(
            documents([(1, " ".join(generate_text(n, 15) for n in (1, 2, 3)))]),
            items_df,
        )
    )
    assert (row["n_items"], row["item_id"], row["matched_tokens"]) == (3, 8, 15)


def test_flags_all_sample_items_case_insensitively(spark, samples):
    items_df = read_table(spark, samples / "sf0.001", "benchmark")
    variants_df = items_df.selectExpr(
        "item_id AS doc_id",
        "explode(array(initcap(text), upper(text), lower(text))) AS text",
    )
    assert (
        flag_contaminated(variants_df, items_df)
        .filter("contaminated AND item_id = doc_id")
        .count()
        == 3 * items_df.count()
    )


def reference_matched_token_count(
    item: str, text: str, window_size: int, min_words: int
) -> int:
    """Count the benchmark item's tokens matched in `text`, using brute-force alignment at every offset."""

    def classify(token: str) -> str:
        return (
            "number"
            if token.isdigit()
            else "unit" if token.lower() in ("kg", "miles") else "word"
        )

    item_tokens = re.findall(r"\w+", item)
    doc_tokens = re.findall(r"\w+", text.lower())
    token_types = [
        (
            "name"
            if token.istitle() and any(map(str.islower, item_tokens))
            else classify(token)
        )
        for token in item_tokens
    ]
    expected = [token.lower() for token in item_tokens]
    width = min(window_size, len(item_tokens))
    matched = set()
    for offset in range(-len(item_tokens), len(doc_tokens)):
        aligned = {
            pos: doc_tokens[pos + offset]
            for pos in range(len(item_tokens))
            if 0 <= pos + offset < len(doc_tokens)
        }
        exact = {pos for pos, token in aligned.items() if token == expected[pos]}
        compatible = exact | {
            pos
            for pos, token in aligned.items()
            if (
                classify(token) != "number"
                if token_types[pos] == "name"
                else token_types[pos] == classify(token) != "word"
            )
        }
        words, names = (
            {pos for pos in aligned if token_types[pos] == token_type}
            for token_type in ("word", "name")
        )
        windows = [
            set(range(start, start + width))
            for start in range(len(item_tokens) - width + 1)
        ]
        hits = [
            positions
            for positions in windows
            if positions <= (exact if positions <= names else compatible)
        ]
        strong_matches = set().union(
            *(
                positions
                for positions in hits
                if positions <= exact or len(positions & words) >= min_words
            )
        )
        for positions in (
            strong_matches,
            *[set().union(*hits)] * (len(set().union(*hits) & words) >= min_words),
        ):
            slot_bindings, name_bindings = (
                {(expected[pos], aligned[pos]) for pos in subset}
                for subset in (positions - words, positions & names)
            )
            if len(dict(slot_bindings)) == len(slot_bindings) and len(
                {value for _, value in name_bindings}
            ) == len(name_bindings):
                matched |= positions
    return len(matched)


def test_benchmark_matches_agree_with_brute_force_alignment(documents, frame):
    rng = random.Random(0)
    vocabulary = "ba ke di lo ba ke di lo Ann Bob Cy 1 2 3 kg miles".split()
    items = [
        " ".join(rng.choices(vocabulary, k=length))
        for length in (1, 2, 3, 5, *range(6, 20))
    ]
    items += ["Ann Bob Cy Ann Bob ba ke di", "Ba Ke Di Lo 1 2"]

    def perturb(item: str) -> str:
        return " ".join(
            rng.choice(vocabulary) if rng.random() < 0.15 else token
            for token in item.split()
        )

    texts = [
        rng.choice([str, str.title, str.lower])(
            perturb(", ".join(rng.sample(items, 3)))
        )
        for _ in range(80)
    ]
    benchmark_df = frame("item_id long, text string", enumerate(items))
    matches_df = benchmark_matches(
        documents(list(enumerate(texts))),
        benchmark_df,
        window=5,
        min_tokens=7,
        min_words=3,
    )
    assert {
        (row.doc.rank, row.item_id): row.matched_tokens for row in matches_df.collect()
    } == {
        (doc_id, item_id): count
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (count := reference_matched_token_count(item, text, 5, 3))
        >= min(len(item.split()), 7)
    }
    assert matches_df.filter("reparameterised").count() > 5
