"""Small synthetic test tables with a known sentiment signal and a wide range of edge cases."""

import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tonewright.frames import frame_from_rows
from tonewright.operators.corpus import labelled_corpus
from tonewright.sources.tables import SCHEMAS

START = datetime(2024, 2, 12, tzinfo=UTC)

GOOD_WORDS = ("great", "lovely", "sturdy", "superb", "handy", "bargain")
BAD_WORDS = ("broke", "flimsy", "awful", "refund", "junk", "leaky")
NEUTRAL_WORDS = (
    *("".join(parts) for parts in product("bdfgk", "aeiou", ("lo", "mmy", "n"))),
    "the",
    "not",
    "it's",
)

EDGE_CASE_LABELS = (
    None,
    "",
    " ",
    '"2"',
    " 1 ",
    "\t2\n",
    "02",
    "1.0",
    "+2",
    "2e0",
    '"1"."0"',
    "0",
    "3",
    "1.5",
    "-1",
    "good",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "12345 !!!",
    "the and of",
    "İSTANBUL \N{KELVIN SIGN}ettle Straße Café ΣΊΣΥΦΟΣ",
    "👍 ねるぽか great_value<br/>don't",
    "great " * 900,
    "x" * 5_000,
    "junk\0junk junk",
    "balo " * 6_000 + "superb",
)
EDGE_CASE_LINES = (
    "",
    "label,title,text",
    '"1","short"',
    ",,",
    '"2","",""',
    '"2","Cut","off in the mid',
    '"1","Stray " quote","junk"',
    "2,plain,great,extra",
    '"3","Other","label"',
    '"1","Back\\slash","a\\nb\\"',
    '"2","Break","great\r\nlovely"',
    ' "2" ,"Padded",  İ ',
)

# Six training rows and four test rows, small enough to verify features and scores by hand.
TINY_TRAIN = (
    ("2", "Great sound, great price"),
    ("2", "The sound is great"),
    ("2", "Good price"),
    ("1", "Bad sound"),
    ("1", "Not good, bad bad price"),
    ("1", "It broke"),
)
TINY_TEST = (
    ("2", "great price"),
    ("1", "bad sound"),
    ("2", "unseen words"),
    ("1", "sound"),
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def create_corpus(
    spark: SparkSession, rows: Sequence[tuple[str | None, str | None]]
) -> DataFrame:
    """Build a corpus from ``(raw label, text)`` pairs, with sequential IDs starting at 0."""
    indexed_rows = ((row_id, *row) for row_id, row in enumerate(rows))
    return labelled_corpus(
        frame_from_rows(spark, "id bigint, label string, text string", indexed_rows),
        "id",
    )


def append_table_file(data_dir: Path, table: str, rows: Sequence[tuple]) -> None:
    """Append ``rows`` to a table as a new Parquet file. The write is atomic, as a stream may be reading the table."""
    fields = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[type_name]) for name, type_name in fields)
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    temp_path = table_dir / ".writing"
    pq.write_table(records, temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def _generate_text(rng: random.Random, is_positive: bool, max_words: int = 40) -> str:
    matching_words, opposing_words = (
        (GOOD_WORDS, BAD_WORDS) if is_positive else (BAD_WORDS, GOOD_WORDS)
    )
    pools = rng.choices(
        [matching_words, opposing_words, NEUTRAL_WORDS],
        [3, 1, 12],
        k=rng.randint(1, max_words),
    )
    words = [rng.choice(pool) for pool in pools] + ["".join(rng.choices("qvwz", k=4))]
    return "".join(
        word + rng.choices([" ", ", ", ' "'], [20, 2, 1])[0] for word in words
    ).capitalize()


def _generate_reviews(rng: random.Random, count: int) -> list[tuple]:
    """Generate reviews skewed to product 7 (a third of rows). IDs start at 0, so train and test IDs overlap."""
    classes = [rng.random() < 0.55 for _ in range(count)]
    rows = [
        (
            "2" if is_pos else "1",
            _generate_text(rng, is_pos, 4),
            _generate_text(rng, is_pos),
        )
        for is_pos in classes
    ]
    rows += [(label, None, _generate_text(rng, True)) for label in EDGE_CASE_LABELS]
    rows += [(label, "Odd", text) for text in EDGE_CASE_TEXTS for label in "12"]
    rows += rows[:10]
    return [
        (row_id, rng.choice([7, 7, 7, 1, 2, 3, None, 100 + row_id, 4]), *row)
        for row_id, row in enumerate(rows)
    ]


def _generate_lines(rng: random.Random, count: int) -> list[tuple]:
    def quote_field(field: str | None) -> str:
        return '"' + (field or "").replace('"', '""') + '"'

    lines = [
        ",".join(map(quote_field, review[2:]))
        for review in _generate_reviews(rng, count)
    ] + list(EDGE_CASE_LINES) * 2
    rng.shuffle(lines)
    return [
        (3 * index, rng.choice(["a.csv", "A.csv", "b.csv.bz2"]), line)
        for index, line in enumerate(lines)
    ]


def _generate_review_feed(rng: random.Random, count: int) -> list[tuple]:
    """Generate review events with duplicates and late arrivals. Review 0 accounts for a third of the events."""
    max_delay = timedelta(hours=48)
    delays = (
        timedelta(minutes=5),
        timedelta(hours=-3),
        max_delay,
        max_delay + timedelta(microseconds=1),
        timedelta(days=9),
    )
    rows = []
    for review_id, product_id, _, title, text in _generate_reviews(rng, count):
        event_time = START + timedelta(
            hours=6 * rng.randrange(12), microseconds=rng.choice([0, -1])
        )
        posted_at = None if review_id % 17 == 16 else event_time
        rows.append(
            (
                review_id,
                product_id,
                title,
                text,
                posted_at,
                event_time + rng.choice(delays),
            )
        )
    rows += rows[:30] + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_label_feed(rng: random.Random, count: int) -> list[tuple]:
    """Generate label events, including multiple labels per review, timestamp ties and orphaned review IDs."""
    rows = []
    for verdict_id in range(count):
        labelled_at = START + timedelta(days=rng.randrange(3))
        label = rng.choice(EDGE_CASE_LABELS) if rng.random() < 0.2 else rng.choice("12")
        rows.append(
            (
                verdict_id,
                rng.randrange(230),
                label,
                labelled_at,
                labelled_at + timedelta(hours=rng.randrange(120)),
            )
        )
    rows += rows[:20]
    rng.shuffle(rows)
    return rows


def _generate_model_runs() -> list[tuple]:
    """Generate the run log. Run 5 was interrupted, run 9 has no scores, and run 10 has a negative duration."""
    runs = (
        (1, "Logistic Regression", "TFIDF", 59.9),
        (1, "LinearSVM", "TFIDF", 60),
        (1, "RandomForest", "TFIDF", 60),
        (1, "LinearSVM", "TFIDF", 60),
        (1, "Naive Bayes", "TFIDF", None),
        (2, "Naive Bayes", "Term Frequencies", 7_200),
        (2, "linearsvm", ' Odd, "quoted" ', 30),
        (9, "Logistic Regression", "TFIDF", 10),
        (9, "RandomForest", "TFIDF", 600),
        (9, "Naive Bayes", "TFIDF", -90),
    )
    return [
        (
            run_id,
            *run,
            START,
            None if seconds is None else START + timedelta(seconds=seconds),
        )
        for run_id, (*run, seconds) in enumerate(runs, start=1)
    ]


def _generate_run_scores(rng: random.Random, count: int) -> list[tuple]:
    """Generate scores. Run 6 is constant, 7 has only positives, 8 only negatives, and 11 is not in the run log."""
    rows = []
    for example_id in range(count):
        label = float(rng.random() < 0.5)
        margin = rng.gauss(label - 0.5, 1)
        probability = 1 / (1 + math.exp(-rng.gauss(margin, 1)))
        scores = {
            1: probability,
            2: rng.choice([margin, margin, 0.0, -0.0]),
            3: round(probability, 1),
            4: rng.choice([margin, margin, None, math.nan, math.inf, -math.inf]),
            6: 0.5,
            7 if label else 8: probability,
            10: min(1.0, 2 * probability),
            rng.choice([5, 11]): probability,
        }
        label = {3: None, 4: 2.0}.get(example_id, label)
        rows += [(run_id, example_id, label, score) for run_id, score in scores.items()]
    return rows + rows[:40]


def _generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    documents = _generate_reviews(rng, 150)
    return {
        "train_reviews": _generate_reviews(rng, 400),
        "test_reviews": _generate_reviews(rng, 200),
        "train_lines": _generate_lines(rng, 200),
        "test_lines": _generate_lines(rng, 100),
        "review_feed": _generate_review_feed(rng, 150),
        "label_feed": _generate_label_feed(rng, 300),
        "model_runs": _generate_model_runs(),
        "run_scores": _generate_run_scores(rng, 120),
        "documents": [(doc_id, text) for doc_id, *_, text in documents[5:]],
        "labels": [
            (doc_id, {"1": 1, "2": 0, "3": 2}.get(label))
            for doc_id, _, label, *_ in documents[:-5]
        ],
    }


TABLES = _generate_tables()
