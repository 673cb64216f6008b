from tessera import workspace


def test_outputs_live_under_the_session_checkpoint_folder(spark):
    root = workspace.checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = workspace.new_path(spark, "t"), workspace.new_path(spark, "t")
    assert a != b and a.startswith(root) and b.startswith(workspace.run_root(spark))
    assert workspace.durable_path(spark, "models", "m").startswith(root + "/tessera/models/")


def test_save_table_reads_back_what_it_wrote(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    back = workspace.save_table(df, spark, "roundtrip")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_clean_policies_replace_the_previous_ones(spark, small, tmp_path, monkeypatch):
    from tessera import workspace
    from tessera.plans import insurance

    monkeypatch.setattr(workspace, "checkpoint_root", lambda spark: str(tmp_path))
    assert insurance.stored_clean(spark) is None
    policies = spark.read.parquet(f"{small}/insurance_policies.parquet")
    insurance.clean_policies(spark, policies.limit(10))
    clean = insurance.clean_policies(spark, policies).clean
    assert insurance.stored_clean(spark).exceptAll(clean).isEmpty()
    assert insurance.stored_clean(spark).count() == clean.count() > 10
