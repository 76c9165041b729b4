"""Import job: convert delivered CSV files into the four raw datasets."""

from finpanel.ingest import files
from finpanel.schemas import RAW_DATASETS
from finpanel.sources.deliveries import Deliveries
from finpanel.sources.releases import Release, publish


def run_file_import(deliveries: Deliveries, output: str) -> Release:
    """Union files with differing headers and publish them as input for the clean and upsert jobs.

    The release also includes ``rejected_lines`` and each file's ``absent_columns``.
    """
    datasets = {
        **files.union_raw_datasets(deliveries),
        "rejected_lines": files.rejected_lines(deliveries),
        "absent_columns": files.absent_columns(deliveries),
    }
    with publish(deliveries.files.sparkSession, output) as release:
        release.write_all(datasets, csv=RAW_DATASETS)
    return release
