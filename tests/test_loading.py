"""Loads of landed files: the gate, the manifest and the tables written. All lines are made
up for the test."""

import datetime as dt

import pytest

from givingscope import schemas
from givingscope.plans import ingest_jobs, model_jobs
from givingscope.sources.versions import read_table

DONORS_CSV = (
    '\ufeffDonor Type,Family Name,Email,Address Line 1,Address  Line 2,City,State,Postal Code,Country,Notes\n'
    'Household,"Moss, Ida",ida@example.org,"1 Elm St\nRear door",,Tulsa,OK,74101,US,x\n'
    'Household,"Ana ""Nan"" Roy",,,,,,,,\n'
)
GIFTS_CSV = (
    "Amount,Trans Date,Family Name,Recurring,Description,Currency Type\n"
    '12.50,2024-01-05T10:00:00-07:00,"Moss, Ida",Yes,"for the garden, and the\nlibrary",ACH\n'
)


@pytest.fixture
def folders(tmp_path):
    for name in ("donors", "gifts"):
        (tmp_path / name).mkdir()
    (tmp_path / "donors" / "d1.csv").write_text(DONORS_CSV, encoding="utf-8")
    (tmp_path / "gifts" / "g1.csv").write_text(GIFTS_CSV, encoding="utf-8")
    return tmp_path


def _load(spark, folders, manifest, root):
    return ingest_jobs.load_csv_exports(spark, f"{folders}/donors", f"{folders}/gifts", manifest, str(folders / root))


def test_csv_exports_load_once(spark, folders):
    first = _load(spark, folders, spark.createDataFrame([], schemas.LOAD_MANIFEST), "first")
    assert sorted(r.file_name.rsplit("/", 1)[1] for r in first.collect()) == ["d1.csv", "g1.csv"]
    donors = {r.family_name: r for r in read_table(spark, "donors_raw", str(folders / "first")).collect()}
    assert set(donors) == {"Moss, Ida", 'Ana "Nan" Roy'}
    assert donors["Moss, Ida"].donor_type == "Household"
    assert donors["Moss, Ida"].address_line_1 == "1 Elm St\nRear door"
    (gift,) = read_table(spark, "transactions_raw", str(folders / "first")).collect()
    assert (gift.amount, gift.description) == (12.5, "for the garden, and the\nlibrary")

    # With all files recorded nothing is loaded again, nor with new files in one folder only.
    again = _load(spark, folders, first, "again")
    assert sorted(again.collect()) == sorted(first.collect())
    (folders / "gifts" / "g2.csv").write_text(GIFTS_CSV, encoding="utf-8")
    half = _load(spark, folders, first, "again")
    assert sorted(half.collect()) == sorted(first.collect())
    assert not (folders / "again" / "transactions_raw").exists()

    (folders / "donors" / "d2.csv").write_text(DONORS_CSV, encoding="utf-8")
    both = _load(spark, folders, first, "again")
    assert both.count() == 4
    assert read_table(spark, "transactions_raw", str(folders / "again")).count() == 2


def test_merge_records_the_gift_files_alone(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    new = ingest_jobs.detect_new_files(spark, folder).collect()
    before = spark.read.parquet(f"{folder}/load_manifest.parquet").count()
    ingest_jobs.upsert_donor_metrics(spark, folder, str(tmp_path))
    after = read_table(spark, "donor_metrics_manifest", str(tmp_path))
    run_at = dt.datetime.fromisoformat(ingest_jobs.RUN_AT).timestamp()
    added = [r.file_name for r in after.collect() if r.loaded_at and r.loaded_at.timestamp() == run_at]
    assert after.count() - before == len(added)
    assert sorted(added) == sorted(r.file_name for r in new if r.stage == "transactions_stage")


def test_undated_lines_are_set_aside(spark, data_root):
    folder = f"{data_root}/odd"
    typed = model_jobs.typed_transactions(spark, folder).count()
    aside = read_table(spark, "transactions_quarantine")
    assert {r.reason for r in aside.select("reason").distinct().collect()} <= {"missing_date", "bad_date"}
    assert typed + aside.count() == spark.read.parquet(f"{folder}/gift_records.parquet").count()


def test_base_metrics_are_tested(spark, data_root):
    base = model_jobs.donor_base_metrics(spark, f"{data_root}/sf0.001")
    assert read_table(spark, "dq_schema").count() == len(base.columns)
    assert "family_name" in base.columns
    for name in ("dq_unique_family_name", "dq_not_null"):
        read_table(spark, name).collect()


def test_malformed_exports_keep_the_old_tables(spark, folders):
    nothing = spark.createDataFrame([], schemas.LOAD_MANIFEST)
    _load(spark, folders, nothing, "kept")
    for bad in ("Amount,Trans Date\n1,2\n", GIFTS_CSV.replace("12.50", "twelve"), GIFTS_CSV.split("\n", 1)[1]):
        (folders / "gifts" / "g2.csv").write_text(bad, encoding="utf-8")
        with pytest.raises(Exception):
            _load(spark, folders, nothing, "kept")
        assert read_table(spark, "transactions_raw", str(folders / "kept")).count() == 1


def test_headings_stand_in_any_order(spark, folders):
    swapped = 'family name , DESCRIPTION,amount,Recurring,Currency  Type,trans_date\n" Roy\\",,7,No,,2024-02-01T00:00:00+00:00\n'
    (folders / "gifts" / "g2.csv").write_text(swapped, encoding="utf-8")
    _load(spark, folders, spark.createDataFrame([], schemas.LOAD_MANIFEST), "mixed")
    rows = {r.family_name: r for r in read_table(spark, "transactions_raw", str(folders / "mixed")).collect()}
    assert set(rows) == {"Moss, Ida", " Roy\\"}
    assert (rows[" Roy\\"].amount, rows[" Roy\\"].description, rows["Moss, Ida"].amount) == (7.0, None, 12.5)


def test_exports_whose_columns_changed(spark, folders):
    gifts, root = folders / "gifts", str(folders / "changed")
    (gifts / "odd [name]+ 100%.csv").write_text('\ufeff"Family  Name",Amount,trans_date,"Fund, old",Amount\nBo,7,x,"a\n""b""",9\nCy,,,,\n', encoding="utf-8")
    table = ingest_jobs.load_changing_exports(spark, str(gifts), root)
    assert table.columns == [*schemas.TRANSACTIONS_RAW.names, "fund,_old", "file_name"]
    rows = {row.family_name: row for row in table.collect()}
    assert (rows["Bo"].amount, rows["Bo"]["fund,_old"], rows["Bo"].recurring, rows["Cy"].amount) == (7.0, 'a\n"b"', None, None)
    assert rows["Moss, Ida"]["fund,_old"] is None and len(rows) == 3
    found = {row.file_name.rsplit("/", 1)[1][:3]: (row.missing, row.additional) for row in read_table(spark, "export_columns", root).collect()}
    assert found == {"g1.": ([], []), "odd": (["recurring", "description", "currency_type"], ["fund,_old"])}

    for line in ("Al,1,x\n", "Al,1,x,y,1,z\n"):
        (gifts / "bad.csv").write_text("Family Name,Amount,Trans Date,Note,More\n" + line, encoding="utf-8")
        with pytest.raises(Exception):
            ingest_jobs.load_changing_exports(spark, str(gifts), root)
        assert read_table(spark, "transactions_raw", root).count() == 3
