import pyarrow as pa
import pytest

from tests.support import made_up
from tonewright import blocks
from tonewright.frames import frame_from_rows
from tonewright.operators.experiments.resumable import resume_comparison
from tonewright.operators.features.coded import coded
from tonewright.operators.features.counts import bucket_counts, term_counts
from tonewright.operators.features.hashing import buckets_of, fit_idf, hashing_tf
from tonewright.operators.features.vocabulary import build_vocabulary
from tonewright.operators.models.catalog import CLASSIFIERS
from tonewright.operators.models.naive_bayes import fit_naive_bayes

TERMS = [
    "a",
    "to",
    "lid",
    "good",
    "great",
    "broken",
    "sturdier",
    "café",
    "😀",
    "日本語",
    "long" * 300 + "er",
]


def test_resume_comparison_reads_each_row_once(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for model in list(CLASSIFIERS):
        monkeypatch.setitem(
            CLASSIFIERS, model, lambda _vectors, space: fit_naive_bayes(space)
        )
    corpora = (
        made_up.create_corpus(spark, [("2", "great lid"), ("1", "junk lid")] * n)
        for n in (10, 3)
    )
    resume_comparison(
        *(corpus.mapInArrow(count_rows, corpus.schema) for corpus in corpora),
        str(tmp_path),
        3,
    )
    assert rows_read.value == 26


@pytest.mark.parametrize("width", [1, 20_000, 2**31 - 1])
def test_term_buckets_match_hashing_tf(spark, width):
    terms = ["", *TERMS]
    hashed_df = hashing_tf(
        frame_from_rows(spark, "terms array<string>", [([term],) for term in terms]),
        width,
    )
    assert buckets_of(pa.array(terms), width).tolist() == [
        row.counts.indices[0] for row in hashed_df.collect()
    ]


def test_multi_block_counts_and_vectors_match_unencoded_corpus(spark, monkeypatch):
    monkeypatch.setattr(blocks, "VALUES_PER_TASK", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = [(None, 0.0, [])] * 4 + [
        (i // 2, float(i % 2), TERMS[i % 11 :] + TERMS[: i % 3] * i) for i in range(30)
    ]
    corpus = frame_from_rows(
        session, "id long, label double, terms array<string>", rows
    ).coalesce(2)
    with coded(corpus) as encoded:
        assert encoded.blocks.count() > 10
        vocabulary = build_vocabulary(encoded, size=6)
        idf = fit_idf(encoded, width=7, min_doc_freq=20)
        pairs = [
            (encoded.term_counts(), term_counts(corpus)),
            (
                encoded.bucket_counts(idf.idx_of),
                bucket_counts(hashing_tf(corpus, 7), "counts"),
            ),
            (
                encoded.vectors(vocabulary.idx_of, vocabulary.unit),
                vocabulary.transform(corpus).drop("terms"),
            ),
            (
                encoded.vectors(idf.idx_of, idf.unit),
                idf.transform(corpus).drop("terms"),
            ),
        ]
        for actual_df, expected_df in pairs:
            assert sorted(actual_df.collect(), key=repr) == sorted(
                expected_df.collect(), key=repr
            )
