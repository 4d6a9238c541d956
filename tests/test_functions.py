from pyspark.sql import functions as F

from cohortspark.functions.names import resolve_alias, resolve_fuzzy
from cohortspark.functions.numbers import is_strict_number, lenient_number, strict_number, to_boolean


def _eval(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_number_forms(spark):
    values = ["80 %", "  45 ", "45.0", "G2", "1e3", "Grade 2", "70-80", "n/a", "", None, "5.", ".5", ".", "-30", "20 Gy", "12 cm3"]
    want = [80.0, 45.0, 45.0, 2.0, 1000.0, None, None, None, None, None, 5.0, 0.5, None, -30.0, 20.0, 123.0]
    assert _eval(spark, lenient_number, values) == want


def test_strict_number_forms(spark):
    values = [" 45 ", "45.0", "1e3", "+2", "80 %", "1d", "2f", "NaN", "", None]
    assert _eval(spark, strict_number, values) == [45.0, 45.0, 1000.0, 2.0, None, None, None, None, None, None]
    assert _eval(spark, is_strict_number, values) == [True, True, True, True, False, False, False, False, False, False]


def test_boolean_flags(spark):
    values = ["1", "0", "TRUE", "no", "Yes", "1.0", " 1", "present", None]
    assert _eval(spark, to_boolean, values) == [True, False, True, False, True, None, None, None, None]


def test_alias_resolution():
    cols = [" Patient_ID ", "MRN", "beam_on_time", "gtvpiv", "Planned Isodose Volume"]
    assert resolve_alias(cols, ["patient_identifier", "patient_id", "mrn"]) == " Patient_ID "
    assert resolve_alias(cols, ["beam_on_time_min", "beam_on_time"]) == "beam_on_time"
    assert resolve_alias(cols, ["v12_cc", "v12"]) is None
    assert resolve_fuzzy(cols, ["piv_cc", "piv"]) == ("gtvpiv", "substring")
    assert resolve_fuzzy(cols, ["planned_isodose_volume"]) == ("Planned Isodose Volume", "exact")
    assert resolve_fuzzy(cols, ["zzz"]) == (None, "none")
