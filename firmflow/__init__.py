"""firmflow: panel analytics and fast-growth classification on Spark.

The library turns raw yearly financial statements (one row per filing) into a
clean firm x year panel, derives growth samples and model features from it,
and evaluates probability classifiers (ROC, AUC, cost-weighted thresholds,
calibration) - all as DataFrame operators that Catalyst plans and executes.

Layout:
    functions/  Column-level rules (null-aware conditionals, safe ratios).
    sources/    Declared schemas, validated ingest, keyed tables on parquet.
    operators/  DataFrame -> DataFrame building blocks (panel, features,
                profiling, splitting, design matrices, evaluation, models).
    plans/      Ready-made jobs ``job(spark, data_dir) -> DataFrame`` that read
                the input tables from ``data_dir`` and run one analysis.
    streaming/  Structured Streaming upkeep of the current panel.
"""

__version__ = "0.1.0"
