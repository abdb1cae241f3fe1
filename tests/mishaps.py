"""Helpers for simulating an interrupted job."""

from pathlib import Path

from wardlens.jobs.workspace import Workspace


def delete_last_checkpoint_commit(workspace: Workspace, checkpoint_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(workspace.path(f"checkpoints/{checkpoint_name}/commits"))
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
