"""Build CLI arguments for running a job on a directory of input tables."""

import inspect
from pathlib import Path

from callyield import cli


def build_cli_args(command: str, data_dir: Path | str, work_dir: Path) -> list[str]:
    """Build arguments for a job that reads `data_dir` and writes `output` and `checkpoint` under `work_dir`."""
    options = {
        "events": f"--events={data_dir}/invitee_events.parquet",
        "deliveries": f"--deliveries={data_dir}/webhook_deliveries.parquet",
        "objects": f"--objects={data_dir}/event_objects.parquet",
        "export": f"--records={data_dir}/export_records.parquet",
        "channel_map": f"--channel-map={data_dir}/channel_map.parquet",
        "snapshots": f"--snapshots={data_dir}/spend_snapshots.parquet",
        "spend": f"--snapshots={data_dir}/spend_snapshots.parquet",
        "facts": f"--facts={work_dir}/facts/output",
        "folder": f"--folder={data_dir}",
        "series_kind": "--series-kind=channel",
        "series_name": "--series-name=social_ads",
        "cutoff": "--cutoff=2025-01-01T00:00:00Z",
        "output": f"--output={work_dir}/output",
        "checkpoint": f"--checkpoint={work_dir}/checkpoint",
    }
    job = (cli.BATCH_JOBS | cli.STREAMING_JOBS)[command]
    parameters = inspect.signature(job).parameters
    return [command, *(options[name] for name in parameters if name in options)]
