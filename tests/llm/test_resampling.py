import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from pricelens.llm import selection
from pricelens.llm.queries import RESAMPLING
from pricelens.llm.resampling import (
    ResamplingSettings,
    filter_resampled_documents,
    resample,
)
from pricelens.llm.selection import kth_key
from tests.builders import collect_multiset
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_words,
    windows,
    with_conflicting_columns,
)


def reference_resampling(rows, target, settings):
    def tokenise(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text):
        ngrams = (
            ngram
            for width in range(1, settings.longest_run + 1)
            for ngram in windows(tokenise(text), width)
        )
        return [zlib.crc32(b" ".join(ngram)) % settings.buckets for ngram in ngrams]

    def gumbel_noise(doc_id):
        id_hash = int(
            hashlib.sha256(f"{settings.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        return math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))

    doc_buckets = [hash_ngrams(text) for _, text, *_ in rows]
    source_counts, target_counts = (
        Counter(bucket for buckets in corpus for bucket in buckets)
        for corpus in (doc_buckets, map(hash_ngrams, target))
    )
    source_total = source_counts.total() + settings.buckets
    target_total = target_counts.total() + settings.buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((source_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in source_counts
    }
    weighted = [
        (i, len(tokenise(text)), len(buckets), sum(map(log_ratios.get, buckets)))
        for (i, text, *_), buckets in zip(rows, doc_buckets)
    ]
    scored = [
        (*row, None if row[0] is None else row[3] + gumbel_noise(row[0]))
        for row in weighted
    ]
    eligible = [
        index
        for index, row in enumerate(scored)
        if row[0] is not None and row[1] >= settings.min_words
    ]
    eligible.sort(key=lambda index: (-scored[index][4], scored[index][0]))
    ranks = dict(
        zip(eligible, range(1, len(eligible) * round(100 * settings.share) // 100 + 1))
    )
    return Counter((*row, ranks.get(index)) for index, row in enumerate(scored))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    generated = [
        (
            100 + i,
            rng.choice([" ", ", ", "_-"]).join(
                generate_words(rng, rng.randint(15, 60))
            ),
        )
        for i in range(500)
    ]
    return [
        *generated,
        (50, "Mixed CASE É é 12a[b`c{d@e"),
        (51, " ".join("z" * size for size in range(70))),
        *EDGE_CASE_DOCS,
    ]


@pytest.mark.parametrize(
    "settings, target",
    [
        (RESAMPLING, ["Ka lo, kalo MI!", None, "ter un"]),
        (
            ResamplingSettings(longest_run=3, buckets=97, min_words=0, share=0.57),
            ["ka lo mi ka lo"],
        ),
        (ResamplingSettings(share=1.0), []),
        (ResamplingSettings(share=0.0), ["ka"]),
    ],
)
def test_weights_and_ranks_match_reference(table, rows, as_if_large, settings, target):
    docs = with_conflicting_columns(table(DOCS_SCHEMA, rows)).repartition(5)
    assert collect_multiset(
        resample(docs, table("text string", zip(target)), settings)
    ) == reference_resampling(rows, target, settings)


def test_duplicate_rows_at_cutoff_do_not_exceed_sample_size(table):
    result = resample(
        table(DOCS_SCHEMA, [(1, "a b")] * 200),
        table("text string"),
        ResamplingSettings(min_words=2),
    )
    assert collect_multiset(result, "rank") == {
        (None,): 180,
        **{(rank,): 1 for rank in range(1, 21)},
    }


def test_multi_megabyte_text_is_not_truncated(table):
    rows = [(1, "filler " * 600_000 + "last"), (2, "last")]
    target = ["last"]
    result = resample(
        table(DOCS_SCHEMA, rows), table("text string", zip(target)), RESAMPLING
    )
    assert collect_multiset(result) == reference_resampling(rows, target, RESAMPLING)


def test_samples_documents_similar_to_target(table):
    rng = random.Random(1)
    rare_syllables = ("zu", "phi", "xo")
    rows = [
        (
            i,
            " ".join(
                generate_words(rng, 40)
                if i % 10
                else generate_words(rng, 40, rare_syllables)
            ),
        )
        for i in range(300)
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, rows))
    target = table(
        "text string", [(" ".join(generate_words(rng, 900, rare_syllables)),)]
    )
    assert collect_multiset(
        filter_resampled_documents(docs, target)
    ) == collect_multiset(docs.filter("doc_id % 10 = 0"))


@pytest.mark.parametrize("k", [1, 7000, 20_000])
def test_each_selection_pass_prunes_a_quarter_with_skewed_partitions(
    spark, monkeypatch, k
):
    sizes, original_medians = [], selection._medians

    def medians_spy(*args):
        sides = original_medians(*args)
        sizes.append(sum(size for side in sides for _, size in side))
        return sides

    monkeypatch.setattr(selection, "_medians", medians_spy)
    skewed = spark.range(0, 19_900, 1, 2).union(spark.range(19_900, 20_000, 1, 6))
    keys = skewed.selectExpr(
        "if(id % 3 = 0, 5000, id) AS first", "xxhash64(id DIV 6) AS second"
    )
    assert kth_key(keys, k) == sorted(map(tuple, keys.collect()))[k - 1]
    assert len(sizes) > 3 and all(
        4 * after <= 3 * before for before, after in zip(sizes[1:], sizes[2:])
    )
