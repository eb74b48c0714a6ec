"""The combined health report agrees with each separately computed profile."""

from decimal import Decimal

from ledgerloom.jobs import profiles


def test_report_matches_parts(spark, data_dir):
    folder = f"{data_dir}/odd"
    report = {(r.section, r.column_name, r.metric): r.value for r in profiles.profile_raw_payroll(spark, folder).collect()}
    shape = profiles.profile_shape(spark, folder).first()
    assert report[("shape", None, "rows")] == str(shape.rows)
    assert report[("shape", None, "columns")] == "16"
    for r in profiles.profile_types(spark, folder).collect():
        assert report[("types", r.column_name, "type")] == r.inferred_type
    for r in profiles.profile_nulls(spark, folder).collect():
        assert report[("nulls", r.column_name, "null_count")] == str(r.null_count)
        assert report[("nulls", r.column_name, "null_pct")] == f"{r.null_pct:.1f}"
    assert report[("duplicates", None, "duplicate_rows")] == str(profiles.profile_duplicates(spark, folder).first()[0])
    q = profiles.profile_parse_quality(spark, folder).first()
    n = profiles.profile_numeric(spark, folder).first()
    assert [report[("salary", "base_salary", m)] for m in ["valid", "bad", "nulls"]] == [str(q.valid), str(q.bad), str(q.nulls)]
    assert Decimal(report[("salary", "base_salary", "avg")]) == Decimal(str(n.avg_value)).quantize(Decimal("0.01"))
    assert report[("salary", "base_salary", "min")] == str(n.min_value)
    assert report[("salary", "base_salary", "max")] == str(n.max_value)
    for r in profiles.profile_cardinality(spark, folder).collect():
        assert report[("cardinality", r.column_name, "distinct_values")] == str(r.distinct_values)
    assert len(report) == 2 + 16 + 32 + 1 + 6 + 6
