"""CSV and Parquet ingest: declared schemas by name, quarantine with reasons, rerun replaces."""

import tempfile

from fundcast.sources import ingest as IG


def test_csv_delivery_with_multiline_text_and_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="delivery-")
    # Rows made up for the test: a multi-line quoted name, a blank key, a bad number,
    # a missing required column, and columns in a different order than declared.
    text = ('school_name,school_id,school_metro_type,school_percentage_free_lunch,school_state,'
            'school_zip,school_city,school_county,school_district\n'
            '"North ""Elm""\nAcademy",s1,urban,55.5,TX,75001,Dallas,Dallas,D1\n'
            'Blank,  ,rural,10,TX,75002,X,Y,D2\n'
            'Bad,s3,rural,lots,TX,75003,X,Y,D3\n'
            'NoState,s4,rural,10,,75004,X,Y,D4\n'
            'Fine,s5,town,,OK,73000,,Z,D5\n')
    with open(f"{folder}/schools.csv", "w") as fh:
        fh.write(text)
    out = tempfile.mkdtemp(prefix="ingested-")
    counts = IG.ingest(spark, folder, out, fmt="csv", tables=("schools",)).first()
    assert (counts["rows_read"], counts["rows_written"], counts["rows_quarantined"]) == (5, 2, 3)
    clean = {r["school_id"]: r for r in spark.read.parquet(f"{out}/clean/schools").collect()}
    assert clean["s1"]["school_name"] == 'North "Elm"\nAcademy' and clean["s1"]["school_percentage_free_lunch"] == 55.5
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantine/schools").collect())
    assert reasons == ["bad school_percentage_free_lunch", "blank school_id", "null school_state"]
    again = IG.ingest(spark, folder, out, fmt="csv", tables=("schools",)).first()
    assert tuple(again) == tuple(counts)
    assert spark.read.parquet(f"{out}/clean/schools").count() == 2
