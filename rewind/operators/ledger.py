"""A ledger of accepted batches that outlives the run that sends them.

A destination gets the batches of a slice in order, so the number accepted so far says which
ones they are. The ledger holds that number, with the messages and bytes in them, in one small
file for each (slice, destination) group. Senders note every batch as soon as it is accepted;
a retried task or a new run of the same plan reads the note and goes on behind it. If a sender
dies between the hub's reply and its note, that one batch is sent again.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyarrow import fs

from rewind.sources.folders import folder_files, write_whole


@dataclass(frozen=True)
class Accepted:
    """What a hub has accepted of a group so far."""

    batches: int = 0
    messages: int = 0
    size_bytes: int = 0

    def plus(self, messages: int, size_bytes: int) -> Accepted:
        return Accepted(self.batches + 1, self.messages + messages, self.size_bytes + size_bytes)


class SendLedger:
    """Ledger in a folder that all executors can write to: a path, or a URI such as ``hdfs://`` or ``s3://``.

    Use one folder for one plan: the same events, order, slices and batch limit.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def accepted(self, slice_idx: int, partition: int) -> Accepted:
        files, root = folder_files(self.folder)
        path = f"{root}/{slice_idx}/{partition}.json"
        if files.get_file_info(path).type == fs.FileType.NotFound:
            return Accepted()
        with files.open_input_stream(path) as note:
            return Accepted(**json.loads(note.read()))

    def note(self, slice_idx: int, partition: int, accepted: Accepted) -> None:
        """Replace the group's note; readers see the old one or the new one, never a part."""
        files, root = folder_files(self.folder)
        files.create_dir(f"{root}/{slice_idx}", recursive=True)
        path = f"{root}/{slice_idx}/{partition}.json"
        write_whole(files, path, json.dumps(asdict(accepted)).encode())
