"""Command line: ``python -m meterflow <command> <input> <output>``.

Commands:
  netflow     packet capture text -> pair counts, busiest first (JSON lines)
  cusflowsta  Ctrl-A readings -> daily mean change and jump flag (JSON lines)
  cusmoc      headerless numeric CSV -> K-means assignments and centres
  cusepiadv   LIBSVM points -> boosted-tree hold-out predictions, RMSE, trees
  prepare     load-curve CSV export -> keyed feature rows (CSV)
  clustercurves  load-curve CSV export -> clustered daily curves (JSON lines)

The Spark session comes from ``spark-submit`` or the environment; the job
never sets a master.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from meterflow.plans import jobs

COMMANDS = {
    "netflow": jobs.flow_report_job,
    "cusflowsta": jobs.consumption_trend_job,
    "cusmoc": jobs.cluster_table_job,
    "cusepiadv": jobs.train_regressor_job,
    "prepare": jobs.prepare_curves_job,
    "clustercurves": jobs.cluster_curves_job,
}


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in COMMANDS:
        names = ", ".join(sorted(COMMANDS))
        print(f"usage: python -m meterflow <command> <input> <output>; commands: {names}", file=sys.stderr)
        return 2
    command, input_path, output_path = argv
    spark = SparkSession.builder.appName(f"meterflow-{command}").getOrCreate()
    try:
        COMMANDS[command](spark, input_path, output_path)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
