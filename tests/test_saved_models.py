from tessera.models.estimators import gbt_classifier
from tessera.plans import deposit


def test_scoring_finds_the_model_of_an_earlier_session(spark, small, monkeypatch):
    def quick_tuning(spark, data):
        if data.tuning is None:
            data.tuning = deposit.Tuning(data.table, (2, 20, 2), gbt_classifier(rounds=2, max_depth=2).fit(data.train))
        return data.tuning

    def no_tuning(spark, data):
        raise AssertionError("a model was fitted again")

    monkeypatch.setattr(deposit, "_PREPARED", {})
    # Its own list of saved models, so that other tests do not find this quick one.
    monkeypatch.setattr(deposit, "_saved_models", lambda spark, at=deposit.durable_path(spark, "quick-models"): at)
    monkeypatch.setattr(deposit, "tune", quick_tuning)
    first = deposit.deposit_batch_scoring(spark, small)
    monkeypatch.setattr(deposit, "_PREPARED", {})
    monkeypatch.setattr(deposit, "tune", no_tuning)
    again = deposit.deposit_batch_scoring(spark, small)
    assert first.count() > 0
    assert first.exceptAll(again).isEmpty()
