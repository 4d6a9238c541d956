"""Readers: CSV sheets as text with encoding detection, and Parquet round trips."""

import os

from cohortspark.plans import etl
from cohortspark.sources.tables import csv_encoding, read_auto, write_parquet


def test_latin1_csv_is_detected(spark, tmp_path):
    # made-up sheet rows; the accented name is written in Latin-1 bytes
    path = os.path.join(tmp_path, "individual.csv")
    with open(path, "wb") as fh:
        fh.write("patient_identifier,age_diagnosis,comments\n1,67 y,Rodr\xedguez\n2,unknown,\n".encode("latin-1"))
    assert csv_encoding(spark, path) == "ISO-8859-1"
    rows = read_auto(spark, path).orderBy("patient_identifier").collect()
    assert rows[0]["comments"] == "Rodr\xedguez"
    assert rows[0]["age_diagnosis"] == "67 y" and rows[1]["comments"] is None


def test_utf8_csv_and_etl_on_csv(spark, tmp_path):
    folder = str(tmp_path)
    with open(os.path.join(folder, "timeseries.csv"), "w", encoding="utf-8") as fh:
        fh.write("visit_id,Patient_ID ,visit_class,days_from_gk,rn_grade,KPS\n")
        fh.write("1,7,GK,  0 ,G2,80 %\n2,7,follow_up,n/a,Grade 2,70-80\n")
    assert csv_encoding(spark, os.path.join(folder, "timeseries.csv")) == "UTF-8"
    ev = etl.build_events(spark, folder).orderBy("time_from_gk_days").collect()
    assert [r["patient_identifier"] for r in ev] == ["7", "7"]
    assert ev[1]["time_from_gk_days"] == 0.0 and ev[1]["ctcae_cns_necrosis"] == 2.0 and ev[1]["kps"] == 80.0
    assert ev[0]["time_from_gk_days"] is None and ev[0]["ctcae_cns_necrosis"] is None and ev[0]["kps"] is None


def test_parquet_round_trip(spark, sf001, tmp_path):
    df = etl.wide_etl_patients(spark, sf001)
    back = spark.read.parquet(write_parquet(df, os.path.join(tmp_path, "patients.parquet")))
    assert back.schema.simpleString() == df.schema.simpleString()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
