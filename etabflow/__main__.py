"""Command line: publish the register, or prepare its zone labels.

    python -m etabflow publish --input DIR --output DIR [--department 78]
        [--all-projections] [--as-of 2026-01-01] [--labels FILE.csv]
        [--single-csv-file] [--run-at 2026-01-01T09:30] [--replace]

``--input`` holds ``establishments.parquet``, ``legal_units.parquet`` and
``geolocations.parquet``. Zone labels come from ``--labels`` (a CSV file with
any accepted header spelling) or, when absent, from ``zone_labels.parquet``
in the input folder if present; otherwise labels fall back to the codes.
Writes ``sourcing_<department or FRANCE>_<yyyyMMdd_HHmm>`` as Parquet and
spreadsheet CSV under ``--output`` and prints the two paths. ``--run-at`` sets
the time in the name. An export of the same name is an error unless ``--replace``
is given: then the new one takes its place once it is complete, and both formats
lie in a folder of that name. Folders of earlier runs that nobody reads any more
are listed on standard error; delete them when no reader is left.

    python -m etabflow labels --geojson FILE.geojson --output LABELS.csv

Turns the zones' GeoJSON file into a label CSV for ``publish --labels``.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from etabflow import jobs, tables
from etabflow.plans import export as ex
from etabflow.plans import register as reg
from etabflow.session import HadoopFS, build_session
from etabflow.sources.labels import labels_from_features, read_geojson_features, read_label_csv, write_label_csv


def _labels(spark, input_dir: str, labels_path: str | None):
    if labels_path:
        return read_label_csv(spark, labels_path)
    path = tables.table_path(input_dir, tables.ZONE_LABELS)
    if HadoopFS(spark, path).exists(path):
        return jobs.zone_label_table(spark, input_dir)
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="etabflow")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="build and export the published register")
    pub.add_argument("--input", required=True)
    pub.add_argument("--output", required=True)
    pub.add_argument("--department", default=None, help="postcode prefix; omit for the whole country")
    pub.add_argument("--all-projections", action="store_true",
                     help="keep overseas geolocations (default: mainland projection only)")
    pub.add_argument("--as-of", default=None, help="reference date for ages, yyyy-mm-dd (default today)")
    pub.add_argument("--labels", default=None, help="zone-label CSV file")
    pub.add_argument("--single-csv-file", action="store_true")
    pub.add_argument("--run-at", default=None, help="time in the export's name, yyyy-mm-ddThh:mm (default now)")
    pub.add_argument("--replace", action="store_true", help="take the place of an earlier export of the same name")
    lab = sub.add_parser("labels", help="turn a GeoJSON file of zones into a label CSV")
    lab.add_argument("--geojson", required=True)
    lab.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    if args.command == "labels":
        spark = build_session(app_name="etabflow-labels")
        write_label_csv(labels_from_features(read_geojson_features(spark, args.geojson)), args.output)
        print(args.output)
        return 0

    run_at = _dt.datetime.fromisoformat(args.run_at) if args.run_at else _dt.datetime.now()
    spark = build_session(app_name="etabflow-publish")
    as_of = _dt.date.fromisoformat(args.as_of) if args.as_of else _dt.date.today()
    df = reg.published_register(
        tables.read(spark, args.input, tables.ESTABLISHMENTS),
        tables.read(spark, args.input, tables.LEGAL_UNITS),
        tables.read(spark, args.input, tables.GEOLOCATIONS),
        _labels(spark, args.input, args.labels),
        department=args.department or None,
        metropolitan_only=not args.all_projections,
        as_of=as_of,
    )
    write = ex.replaceable_export if args.replace else ex.export
    paths = write(df, args.output, args.department or None, run_at, single_csv_file=args.single_csv_file)
    for folder in paths.left_over:
        print(f"no longer read: {folder}", file=sys.stderr)
    print(paths.parquet)
    print(paths.csv)
    return 0


if __name__ == "__main__":
    sys.exit(main())
