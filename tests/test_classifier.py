"""The learned fraud model: held-out accuracy and one probability per transfer."""

from pyspark.sql import functions as F

from transferlens.operators.classifier import learned_fraud_classifier
from transferlens.sources.tables import Tables


def test_held_out_auc_and_probabilities(spark, sf001):
    t = Tables(spark, sf001)
    scores, _model, auc = learned_fraud_classifier(t.transfers, t.recipients, t.users, t.status_updates)
    assert auc >= 0.65
    assert scores.count() == t.transfers.count() == scores.select("txn_id").distinct().count()
    assert scores.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1) | F.col("fraud_probability").isNull()).count() == 0


def test_training_keeps_no_features_in_memory(spark, sf0001):
    from transferlens.operators.classifier import learned_fraud_classifier
    from transferlens.sources.tables import Tables

    t = Tables(spark, sf0001)
    scores, _, _ = learned_fraud_classifier(t.transfers, t.recipients, t.users, t.status_updates)
    assert "InMemoryRelation" not in scores._jdf.queryExecution().withCachedData().toString()
