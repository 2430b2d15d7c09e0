"""All CSV files in this module, including the malformed ones, are synthetic test data."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import long_text
from tests.support import (
    assert_rows_equal,
    records,
    settings,
    read_parquet_rows,
    to_sorted_tuples,
)
from wardflow.errors import InvalidDeliveryError, MissingTableError, UnknownLabelError
from wardflow.jobs.corpus import CorpusLayers
from wardflow.operators import ingest
from wardflow.plans import corpus
from wardflow.sources.deliveries import DELIVERY_MANIFEST_FILE, read_delivery

HEADER = "condition_label,medical_abstract"


def delivery(file_id, text, expected_rows=1, kind="train"):
    return dict(
        file_id=file_id,
        file_name=f"{file_id}.csv",
        file_kind=kind,
        expected_rows=expected_rows,
        csv_text=text,
    )


def expected_verdicts(files):
    rows = set()
    for file in files:
        verdict, parsed_rows = brute_force.read_delivery(file)
        n_rows = None if parsed_rows is None else len(parsed_rows)
        rows.add(
            (file["file_id"], file["file_name"], file["expected_rows"], n_rows, verdict)
        )
    return rows


def test_validate_files_returns_expected_verdicts(table):
    cases = [
        (None, "unreadable", None),
        ("", "unreadable", None),
        ("\ufeff\r\n\n", "unreadable", None),
        (f'{HEADER}\n1,"cut off', "unreadable", None),
        (f'{HEADER}\n1,"cut off after a doubled quote""', "unreadable", None),
        (f"{HEADER}\n1,a,b", "unreadable", None),
        (f"{HEADER}\n1,a,", "unreadable", None),
        ("condition_label\n1,a", "unreadable", None),
        (f"{HEADER},extra\n1,a,b", "bad_columns", 1),
        ("medical_abstract,condition_label\na,1", "bad_columns", 1),
        ("condition_label, medical_abstract\n1,a", "bad_columns", 1),
        (f"{HEADER.upper()}\n1,a\n2,b", "bad_columns", 2),
        (HEADER, "bad_count", 0),
        (f"{HEADER}\n1,a\n \n", "bad_count", 2),
        (f"\ufeff\n{HEADER}\r\n\r\n1,a\r\n\n", "ok", 1),
        ('\ufeff"condition_label","medical_abstract"\n1', "ok", 1),
        (f'{HEADER}\n1,a 5" scar', "ok", 1),
        (f'{HEADER}\n""', "ok", 1),
    ]
    files = table(
        "corpus_files", [delivery(i, case[0]) for i, case in enumerate(cases)]
    )
    verdicts = ingest.validate_files(files).select("file_id", "verdict", "n_rows")
    assert_rows_equal(verdicts, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_bronze_records_preserve_raw_text(table):
    lines = [
        ('1,"a, ""b""\r\n\nc\\"', 1, 'a, "b"\r\n\nc\\'),
        ('"007", padded ', 7, " padded "),
        ("-1,NA", None, "NA"),
        ('1.0,""', None, None),
        ("٣,null", None, "null"),
        ("1234567890123456789,", None, None),
        ('"2\n",lone\rreturn', None, "lone\rreturn"),
        ("99", 99, None),
    ]
    text = "\r\n".join([HEADER, *(line for line, _, _ in lines)])
    validated = ingest.validate_files(
        table("corpus_files", [delivery(1, text, len(lines), "test")] * 2)
    )
    expected = [
        (1, record_no, "test", *line[1:]) for record_no, line in enumerate(lines, 1)
    ]
    assert_rows_equal(ingest.build_bronze_records(validated), expected)


def test_parsing_random_files_matches_stdlib_csv(table):
    rng = random.Random(5)
    fragments = ["1", "é", " ", ",", '"', '""', "\n", "\r\n", "\\", '\n2,"']
    bodies = ("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000))
    files = [
        delivery(i, f"{HEADER}\n{body}", rng.choice([1, 2]))
        for i, body in enumerate(bodies)
    ]
    validated = ingest.validate_files(table("corpus_files", files))
    assert_rows_equal(
        validated.select(*ingest.VERDICT_COLUMNS), expected_verdicts(files)
    )
    assert_rows_equal(ingest.build_bronze_records(validated), brute_force.bronze(files))


def write_delivery(root, files):
    """Write the files and their delivery manifest to ``root`` and return it."""
    for file in files:
        if file["csv_text"] is not None:
            Path(root.path, file["file_name"]).write_bytes(file["csv_text"].encode())
    Path(root.path, DELIVERY_MANIFEST_FILE).write_text(
        "\n".join(map(json.dumps, files))
    )
    return root


def assert_matches_whole_file_read(df, files):
    file_ids = F.create_map(
        *(F.lit(file[key]) for file in files for key in ("file_name", "file_id"))
    )
    validated = ingest.validate_files(
        df.withColumn("file_id", file_ids[F.col("file_name")])
    )
    verdicts = validated.filter("record_no = 0").select(*ingest.VERDICT_COLUMNS)
    assert_rows_equal(verdicts, expected_verdicts(files))
    assert_rows_equal(ingest.build_bronze_records(validated), brute_force.bronze(files))


@pytest.mark.parametrize("multiline", [False, True])
def test_large_file_on_disk_is_split_across_tasks(spark, root, multiline):
    rng, samples = random.Random(6), [
        "1,plain",
        '2,a 5" scar',
        '3,"a, ""b"""',
        "",
        "4",
        "\ufeff5,x",
    ]
    samples += [
        '6,"x\r\n\n7,y"',
        '7,"\n"',
        '"8\n","\n""\n"',
        '9,"' + "z\n" * 2_000 + '"',
    ] * multiline
    lines = (
        rng.choices(samples, [1 / (1 + len(sample)) for sample in samples], k=3_000)
        + samples
    )
    text = "\ufeff" + "".join(
        line + rng.choice(["\n", "\r\n"]) for line in [HEADER, *lines]
    )
    files = [delivery(1, text, sum(map(bool, lines))) | {"file_name": "B +1%.CSV"}]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        df = read_delivery(write_delivery(root, files), multiline)
    assert max(len(row["csv_text"]) for row in records(df)) < len(text) / 4
    assert_matches_whole_file_read(df, files)


def test_parsing_random_files_on_disk_matches_stdlib_csv(root):
    rng = random.Random(7)
    fragments = ["1", "é", ",", '"', '""', "\n", "\r\n", '\n2,"']
    bodies = [
        f"{HEADER}\n" + "".join(rng.choices(fragments, k=rng.randrange(9)))
        for _ in range(200)
    ]
    files = [delivery(i, text) for i, text in enumerate([None, "", "\r\n", *bodies])]
    assert_matches_whole_file_read(read_delivery(write_delivery(root, files)), files)


def test_reads_exactly_the_files_in_manifest_regardless_of_name(root):
    names = ["_part.csv", ".c.csv", "a._COPYING_", "_(x)[1]"]
    names += ["a*.csv", "[ab]{c,d}?.csv", "k=v", "é \\"]
    files = [
        delivery(i, f"{HEADER}\n{i},text") | {"file_name": n}
        for i, n in enumerate(names)
    ]
    # This unlisted file is invalid gzip, so any reader that opens it will fail.
    Path(root.path, "another.csv.gz").write_bytes(b"not gzip")
    assert_matches_whole_file_read(read_delivery(write_delivery(root, files)), files)


def test_handles_delivery_with_all_files_missing(root):
    files = [delivery(1, None)]
    assert_matches_whole_file_read(read_delivery(write_delivery(root, files)), files)


def test_long_files_and_fields_do_not_overflow_the_stack(table):
    text = f'{HEADER}\n1,"' + 'ab""\n' * 100_000 + '"\n' + "2,plain\n" * 50_000
    validated = ingest.validate_files(
        table("corpus_files", [delivery(1, text, 50_001)])
    )
    sizes = ingest.build_bronze_records(validated).selectExpr(
        "count(*)", "max(length(text))"
    )
    assert to_sorted_tuples(sizes) == [(50_001, 400_000)]


def test_ingest_queries_match_stdlib_csv_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    files = read_parquet_rows(data_dir, "corpus_files")
    verdicts = expected_verdicts(files)
    bronze = brute_force.bronze(files)
    assert_rows_equal(corpus.bronze_ingest(spark, data_dir), verdicts)
    assert_rows_equal(corpus.csv_records(spark, data_dir), bronze)

    urgencies = {}
    for category in sorted(
        read_parquet_rows(data_dir, "taxonomy"), key=lambda row: row["severity"]
    ):
        for *_, label, text in bronze:
            if label == category["condition_label"] and len(text or "") >= 50:
                urgencies[text] = category["urgency"]
    splits = brute_force.split(urgencies)
    checksum = sum(
        int(brute_force.sha256(f"{s}|{t}|{urgencies[t]}")[:15], 16)
        for t, s in splits.items()
    )
    n_ok = sum(row[-1] == "ok" for row in verdicts)
    sizes = [list(splits.values()).count(name) for name in ("train", "val", "test")]
    digest = brute_force.sha256(f"{len(splits)}|{checksum}")[:16]
    expected = (
        n_ok,
        len(verdicts) - n_ok,
        len(bronze),
        3,
        "attention,normal,urgent",
        *sizes,
        digest,
    )
    assert_rows_equal(corpus.corpus_prepare(spark, data_dir), [expected])


@pytest.fixture
def files(table):
    valid_csv = "\n".join(
        [HEADER, *(f"{i % 5 + 1},{long_text(i)}" for i in range(10)), "99,short"]
    )
    labels = delivery(3, "condition_label,condition_name\n1,growths", kind="labels")
    return table(
        "corpus_files", [delivery(1, valid_csv, 11), delivery(2, valid_csv, 12), labels]
    )


def test_prepare_is_idempotent(files, taxonomy, root):
    layers = CorpusLayers(root)
    first = records(layers.prepare(files, taxonomy))
    assert records(layers.prepare(files.union(files), taxonomy)) == first
    assert (first[0]["n_files_ok"], first[0]["n_bronze"], first[0]["n_train"]) == (
        2,
        11,
        7,
    )
    assert to_sorted_tuples(layers.failed_files(), "file_id", "verdict") == [
        (2, "bad_count")
    ]
    assert to_sorted_tuples(layers.rejected_rows(), "condition_label", "text") == [
        (99, "short")
    ]
    assert to_sorted_tuples(layers.funnel()) == [(11, 0, 1, 0, 0, 10)]


def test_strict_mode_raises_before_writing_layer(files, taxonomy, root):
    layers = CorpusLayers(root)
    with pytest.raises(InvalidDeliveryError, match="2.csv"):
        layers.prepare(files, taxonomy, strict=True)
    with pytest.raises(MissingTableError):
        layers.bronze()
    with pytest.raises(UnknownLabelError, match="99"):
        layers.prepare(files.filter("file_id != 2"), taxonomy, strict=True)
    with pytest.raises(MissingTableError):
        layers.silver()
