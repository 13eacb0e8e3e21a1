import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from tests.llm.corpora import collect_and_check_passthrough, edge_case_rows, split_words
from wattledger.llm.katz import KatzModel, good_turing_discounts, train_katz
from wattledger.llm.katz_scoring import score_documents
from wattledger.llm.katz_tables import write_katz_tables
from wattledger.llm.ngrams import (
    find,
    extract_ngrams,
    plan_shard_layout,
    sum_ngram_counts,
    token_ids,
)
from wattledger.llm.packing import shard_sort_order, packed, unpack_blocks

BEGIN, FINISH = object(), object()


def tokens(text):
    return [word.encode().lower() for word in split_words(text)] + [FINISH]


class ReferenceKatzModel:
    """Reference implementation of Katz backoff that follows the definition directly."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][token] += 1
        self.frequencies = Counter(
            (len(c), n) for c, counts in self.followers.items() for n in counts.values()
        )
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def events(self, text):
        padded = [BEGIN] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def discount(self, context_length, count):
        n_1, n_count, n_next, n_6 = (
            self.frequencies[context_length, n] for n in (1, count, count + 1, 6)
        )
        if count > 5 or 6 * n_6 >= n_1:
            return 1
        ratio = ((count + 1) * n_next / (count * n_count) - 6 * n_6 / n_1) / (
            1 - 6 * n_6 / n_1
        )
        return ratio if 0 < ratio < 1 else 1

    def seen(self, context):
        counts = self.followers.get(context, {})
        discounted = {
            token: n * self.discount(len(context), n) for token, n in counts.items()
        }
        total = sum(counts.values()) + (discounted == dict(counts))
        return {token: n / total for token, n in discounted.items()}

    def backoff(self, context):
        lower_order_mass = (
            sum(self.probability(context[1:], token) for token in self.seen(context))
            if context
            else 0
        )
        return (1 - math.fsum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, token):
        if token in self.seen(context):
            return self.seen(context)[token]
        return self.backoff(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def zipf_text(seed, length=60):
    """Generate Zipf-like text where one bigram makes up about a third of the words, skewing its contexts."""
    rng = random.Random(seed)
    return " ".join(
        "Of THE" if rng.random() < 0.2 else f"w{int(rng.paretovariate(0.3))}"
        for _ in range(length)
    )


TRAINING_ROWS = [
    *((n, zipf_text(n)) for n in range(300)),
    (300, zipf_text(300, 25_000)),
    *edge_case_rows()[:4],
    *edge_case_rows()[5:],
]
HELD_OUT_ROWS = [
    *((n, zipf_text(n)) for n in range(1000, 1060)),
    (1000, "one id with a second text"),
    *edge_case_rows(2000),
]


@pytest.fixture(scope="module")
def model(documents, tmp_path_factory):
    return train_katz(
        documents(TRAINING_ROWS),
        str(tmp_path_factory.mktemp("katz") / "model"),
        tokens_per_shard=1500,
    )


def assert_scores(rows, reference):
    unigrams = reference.followers[()]
    smoothed_total = unigrams.total() + 0.5 * (len(unigrams) + 1)
    for row in rows:
        counts = [unigrams[token] for token in tokens(row["text"])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            sum(count > 0 for count in counts),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in counts), abs=1e-6
        )
        assert row["score"] == pytest.approx(reference.score(row["text"]), abs=1e-6)
        assert row["score_per_token"] == pytest.approx(row["score"] / len(counts))


def test_reference_probabilities_sum_to_one_for_seen_and_unseen_contexts():
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], 3)
    vocabulary = [*reference.followers[()], b"never seen"]
    for context in [
        (b"of", b"the"),
        (BEGIN, BEGIN),
        (b"w1", b"w2"),
        (b"unseen", b"the"),
        (b"unseen", b"too"),
    ]:
        assert math.fsum(
            reference.probability(context, token) for token in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_sharded_scoring_with_reloaded_model_matches_reference(spark, documents, model):
    reloaded = KatzModel.load(spark, model.path)
    rows = collect_and_check_passthrough(
        score_documents(
            documents(TRAINING_ROWS + HELD_OUT_ROWS), reloaded, tokens_per_shard=1100
        )
    )
    assert len(rows) == len(TRAINING_ROWS + HELD_OUT_ROWS)
    assert (model.estimates.discounts[:, 1] < 1).all()
    assert_scores(rows, ReferenceKatzModel([text for _, text in TRAINING_ROWS], 3))


def test_sql_joins_on_written_tables_reproduce_reference_scores(
    spark, documents, frame, model
):
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], 3)
    tables = write_katz_tables(documents(TRAINING_ROWS), model)
    word_to_id = {word.encode(): token for word, token in tables.words.collect()} | {
        BEGIN: 0,
        FINISH: 1,
    }
    texts = [text for _, text in TRAINING_ROWS[:5] + HELD_OUT_ROWS[:20]]
    events = [
        (key, *(word_to_id.get(word, -1) for word in (*context, token)))
        for key, text in enumerate(texts)
        for context, token in reference.events(text)
    ]
    scores_df = spark.sql(
        """SELECT sum(coalesce(n3.log_probability, zeroifnull(c3.log_backoff) + coalesce(n2.log_probability,
            zeroifnull(c2.log_backoff) + coalesce(n1.log_probability, c1.log_backoff))))
        FROM {events}
        LEFT JOIN {ngrams} n3 ON n3.context = array(a, b) AND n3.token = c
        LEFT JOIN {ngrams} n2 ON n2.context = array(b) AND n2.token = c
        LEFT JOIN {ngrams} n1 ON n1.order = 1 AND n1.token = c
        LEFT JOIN {contexts} c3 ON c3.context = array(a, b)
        LEFT JOIN {contexts} c2 ON c2.context = array(b)
        LEFT JOIN {contexts} c1 ON c1.order = 1
        GROUP BY key ORDER BY key""",
        events=frame("key int, a long, b long, c long", events),
        ngrams=tables.ngrams,
        contexts=tables.contexts,
    )
    assert [score for (score,) in scores_df.collect()] == pytest.approx(
        list(map(reference.score, texts)), abs=1e-6
    )
    assert tables.ngrams.count() == sum(map(len, reference.followers.values()))


def test_lexicon_keeps_most_frequent_words_within_byte_limit(frame, monkeypatch):
    texts_df = frame("text string", [(text or "",) for _, text in TRAINING_ROWS])
    full_lexicon, _ = plan_shard_layout(texts_df, 3, 1500)
    monkeypatch.setattr("wattledger.llm.ngrams.LIST_BYTES", 80)
    truncated, _ = plan_shard_layout(texts_df, 3, 1500)
    assert 2 <= len(truncated) <= 10 < len(full_lexicon) and truncated.equals(
        full_lexicon[: len(truncated)]
    )


def test_ngrams_with_skewed_context_are_distributed_across_all_shards(model):
    ngrams = extract_ngrams(
        *token_ids(pa.array([f"of the w{n}" for n in range(500)]), model.lexicon), 3
    )[:, 2::4]
    layout = model.estimates.layout
    assert len(set(layout.shard_of(ngrams))) == layout.shards


@pytest.mark.parametrize(
    "order, training",
    [(2, ["a b"] * 9), (1, [])],
    ids=["nothing to discount", "no rows"],
)
def test_degenerate_corpora_give_finite_scores(documents, order, training):
    degenerate_model = train_katz(documents(list(enumerate(training))), order=order)
    rows = collect_and_check_passthrough(
        score_documents(
            documents([(1, "a b"), (2, "b a c"), (3, None)]), degenerate_model
        )
    )
    assert len(rows) == 3
    assert_scores(rows, ReferenceKatzModel(training, order))


def test_empty_input_returns_no_rows(documents, model):
    assert collect_and_check_passthrough(score_documents(documents([]), model)) == []


def test_discounted_mass_equals_singleton_count():
    frequencies = np.array([0, 1000, 300, 140, 80, 50, 35])
    discounted_mass = (
        (1 - good_turing_discounts(frequencies)) * np.arange(7) * frequencies
    )
    assert discounted_mass.sum() == pytest.approx(1000)


@given(
    strategies.lists(
        strategies.tuples(
            strategies.integers(0, 3), *[strategies.integers(-(2**63), 2**63 - 1)] * 2
        )
    )
)
def test_pack_unpack_round_trip(rows):
    shards, *columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert (
        unpack_blocks(packed(columns, shards), 2)
        == np.array(columns)[:, shard_sort_order(shards)]
    ).all()


def test_long_ngrams_with_large_token_ids_do_not_collide():
    ngrams = np.random.default_rng(0).choice(
        [0, 7, 2**22, 2**62 + 5, 2**63 - 1], (6, 4000)
    )
    ngram_counts = sum_ngram_counts(ngrams, np.ones(4000, np.int64))
    assert [(tuple(row[:-1]), row[-1]) for row in ngram_counts.T] == sorted(
        Counter(map(tuple, ngrams.T)).items()
    )
    assert (ngram_counts[:-1, find(ngram_counts[:-1], ngrams)] == ngrams).all()
