import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from pricelens.llm import exchange, frames
from pricelens.llm.quality_rules import apply_quality_rules
from pricelens.llm.queries import RULES
from tests.builders import collect_multiset
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_words,
    split,
    windows,
    with_conflicting_columns,
)


class ReferenceKneserNey:
    """Textbook Kneser-Ney model of the distinct texts except ``held_out``, with discounts estimated from all of them.

    Each n-gram is a tuple prefixed with its language. None marks a document boundary.
    """

    def __init__(self, rows, held_out=None):
        texts = {(text, lang) for _, text, lang, *_ in rows if split(text)}
        self.orders = self.counted(texts - {held_out})
        self.vocabulary = Counter(lang for lang, _ in self.orders[0])
        self.discounts = [
            self.estimated(Counter(counts.values())) for counts in self.counted(texts)
        ]
        self.weigh()

    def counted(self, texts):
        trigrams = Counter(
            ngram for text, lang in texts for ngram in self.grams(text, lang)
        )
        bigrams = Counter()
        for (lang, _, second, third), count in trigrams.items():
            bigrams[lang, second, third] += count if second is None else 1
        inner_trigrams = Counter(
            {ngram: count for ngram, count in trigrams.items() if ngram[2] is not None}
        )
        return [
            Counter((lang, third) for lang, _, third in bigrams),
            bigrams,
            inner_trigrams,
        ]

    @staticmethod
    def estimated(n):
        discounts = {
            k: k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
        }
        return {
            k: discount if 0 < discount < k else k / 2
            for k, discount in discounts.items()
        }

    def weigh(self):
        self.own, self.totals, self.kept = {}, Counter(), Counter()
        for counts, discounts in zip(self.orders, self.discounts):
            for ngram, count in counts.items():
                self.own[ngram] = count - discounts[min(count, 3)]
                self.totals[ngram[:-1]] += count
                self.kept[ngram[:-1]] += self.own[ngram]

    @staticmethod
    def grams(text, lang):
        return [
            (lang, *window) for window in windows([None, None, *split(text), None], 3)
        ]

    def chance(self, lang, first, second, third):
        probability = 1 / (self.vocabulary[lang] + 1)
        for context in ((lang,), (lang, second), (lang, first, second)):
            if total := self.totals[context]:
                probability = (
                    self.own.get((*context, third), 0)
                    + (total - self.kept[context]) * probability
                ) / total
        return probability

    def perplexity(self, text, lang):
        ngrams = self.grams(text, lang)
        return math.exp(
            -sum(math.log(self.chance(*ngram)) for ngram in ngrams) / len(ngrams)
        )


def leave_one_out_perplexity(rows, text, lang):
    return ReferenceKneserNey(rows, (text, lang)).perplexity(text, lang)


def compute_base_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    counts = Counter(ngrams := windows(words, 5))
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def rows():
    """Synthetic texts with Zipfian word frequencies: one language has a small vocabulary, the other a large one."""
    rng, generated = random.Random(5), []
    for lang, size in (("aa", 60), ("bb", 1500)):
        vocabulary, weights = generate_words(rng, size), [
            1 / rank for rank in range(1, size + 1)
        ]
        generated += [
            (" ".join(rng.choices(vocabulary, weights, k=rng.randint(60, 120))), lang)
            for _ in range(120)
        ]
    generated += [
        ("a <b> 5%\n\n \na <b> 5%\n \na <b> 5%\r\na <b> 5%", "aa"),
        ("a b c d e " * 2 + "x " * 3, None),
    ]
    return [(100 + index, *row) for index, row in enumerate(generated)] + EDGE_CASE_DOCS


def test_reference_model_probabilities_sum_to_one(rows):
    model = ReferenceKneserNey(rows)
    words = {
        ngram[3]
        for _, text, lang, *_ in rows
        if lang == "aa"
        for ngram in model.grams(text, lang)
    }
    for _, *context, _ in model.grams(*rows[0][1:])[:20]:
        assert sum(
            model.chance("aa", *context, word) for word in [*words, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "passes, fan_out", [(1, 256), (2, 3)], ids=["direct", "in_passes_and_steps"]
)
def test_metrics_and_perplexities_match_reference(
    table, rows, monkeypatch, passes, fan_out
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    monkeypatch.setattr(frames, "FILTER_SLOTS", 4)
    monkeypatch.setattr(
        "pricelens.llm.quality_rules.plan_passes", lambda *_: (passes, 7)
    )
    result = apply_quality_rules(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)).repartition(3)
    )
    assert collect_multiset(result, *result.columns[:7]) == Counter(
        (doc_id, *compute_base_metrics(text)) for doc_id, text, *_ in rows
    )
    result_rows = result.collect()
    for doc_id, text, lang, *_ in [*rows[:240:24], *rows[240:]]:
        expected = (
            pytest.approx(leave_one_out_perplexity(rows, text, lang), rel=1e-4)
            if split(text)
            else None
        )
        assert expected in [
            row.perplexity for row in result_rows if row.doc_id == doc_id
        ]
    assert result.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_boilerplate_is_scored_by_trigrams(table, rows):
    # Synthetic boilerplate with a fixed word order. It is also the only content in language "cc".
    boilerplate = " ".join(f"clause{i}" for i in range(40))
    docs = rows[:240] + [
        (i, f"{boilerplate} {i}", "bb" if i < 30 else "cc") for i in range(40)
    ]
    perplexities = {
        row.doc_id: row.perplexity
        for row in apply_quality_rules(table(DOCS_SCHEMA, docs)).collect()
    }
    assert perplexities[0] < 2
    expected = [leave_one_out_perplexity(docs, *docs[i][1:]) for i in (240, 279)]
    assert [perplexities[0], perplexities[39]] == pytest.approx(expected, rel=1e-4)


def test_keeps_good_texts_with_exact_or_near_duplicates(table, rows):
    exact, near = rows[130][1], rows[131][1]
    docs = (
        rows[:240]
        + [(i, exact, "bb") for i in range(10)]
        + [(10 + i, f"{near} {i}", "bb") for i in range(10)]
    )
    result = (
        apply_quality_rules(table(DOCS_SCHEMA, docs)).toPandas().set_index("doc_id")
    )
    assert (
        result.kept.all()
        and result.perplexity[10] < result.min_perplexity[10] < result.perplexity[0]
    )


def test_multi_megabyte_text_is_not_truncated(table):
    text = " ".join(f"w{i % 300_000}" for i in range(400_000))
    (row,) = apply_quality_rules(table(DOCS_SCHEMA, [(1, text)])).collect()
    assert row[1:7] == compute_base_metrics(text)


def test_exchange_fan_out_is_bounded_with_many_shards():
    keys = np.sort(
        np.random.default_rng(0).integers(2**64, size=(1, 100_000), dtype=np.uint64)
    )
    terabyte_exchange = exchange.ShardExchange(
        10**12 // frames.TEXT_BYTES_PER_SHARD,
        lambda table: table[0],
        lambda table: table,
    )
    for step in range(terabyte_exchange.last_step() + 1):
        shards, blocks = terabyte_exchange.sent(keys, step)
        assert (
            len(blocks) <= exchange.FAN_OUT
            and (np.hstack(list(map(exchange.decoded, blocks))) == keys).all()
        )
        keys = exchange.decoded(blocks[-1])
    assert shards[-1] == int(keys[0, 0]) * terabyte_exchange.shards >> 64


def test_applies_min_and_max_perplexity_per_language(table, rows):
    # Synthetic noise, plus synthetic spam sampled from six keywords.
    noise = " ".join(f"noise{i}" for i in range(60))
    keywords = [f"keyword{i}" for i in range(6)]
    rng = random.Random(0)
    outliers = [
        (1, noise, "aa"),
        *((2 + i, " ".join(rng.choices(keywords, k=20)), "bb") for i in range(20)),
    ]
    result = apply_quality_rules(table(DOCS_SCHEMA, rows[:240] + outliers)).toPandas()
    assert set(result.doc_id[result.perplexity > result.max_perplexity]) == {1}
    assert set(result.doc_id[result.perplexity < result.min_perplexity]) == set(
        range(2, 22)
    )
    assert set(result.doc_id[result.kept]) == set(range(100, 340))
    assert result.max_perplexity.nunique() == 2


def test_production_rules_reject_spam_far_below_first_quartile(table, rows):
    # Synthetic spam sampled from six keywords.
    rng = random.Random(0)
    keywords = [f"keyword{i}" for i in range(6)]
    spam = [(2 + i, " ".join(rng.choices(keywords, k=20)), "bb") for i in range(20)]
    scores = {
        i: math.log(leave_one_out_perplexity(rows[:240] + spam, *doc))
        for i, *doc in rows[120:240] + spam
    }
    q1, _, q3 = statistics.quantiles(
        [round(score, 2) for score in scores.values()], method="inclusive"
    )
    outlier_ids = {
        i
        for i, score in scores.items()
        if score < q1 - 3 * max(q3 - q1, RULES.min_range)
    }
    result = apply_quality_rules(
        table(DOCS_SCHEMA, rows[:240] + spam), RULES
    ).toPandas()
    assert outlier_ids and outlier_ids <= set(range(2, 22))
    assert set(result.doc_id[~result.kept]) == outlier_ids
