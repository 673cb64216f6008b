from tessera.plans.insurance_models import price_policies
from tessera.sources.tables import read_csv_inferred
from tessera.sources.text import write_csv


def test_line_breaks_in_values_keep_rows_and_types(spark, small, tmp_path):
    path = str(tmp_path / "policies")
    policies = spark.read.parquet(f"{small}/insurance_policies.parquet").dropDuplicates(["policy_id"]).where("sex is not null")
    odd = policies.orderBy("policy_id").limit(1).selectExpr(
        "cast(-1 as bigint) as policy_id", "30 as age", "'male\n' as sex", "22.5D as bmi", "1 as children",
        "'no' as smoker", "'say \"a\",\nb' as region", "cast(null as double) as charges",
    )
    write_csv(policies.unionByName(odd), path)
    read = read_csv_inferred(spark, path)
    assert dict(read.dtypes) == {
        "policy_id": "bigint", "age": "int", "sex": "string", "bmi": "double", "children": "int", "smoker": "string", "region": "string", "charges": "double",
    }
    assert read.count() == policies.count() + 1
    assert read.where("policy_id = -1").first()["region"] == 'say "a",\nb'
    assert price_policies(read).where("policy_id = -1").count() == 1
