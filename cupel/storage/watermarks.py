"""High watermarks: the maximum loaded value of each dataset's incremental column."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from cupel.storage.location import Location, JsonRecordFile


@dataclass(frozen=True)
class Watermark:
    """A value of any orderable Spark ``type``, serialized as a string that casts back losslessly."""

    column: str
    type: str
    value: str


class Watermarks:
    """Stores the watermarks of all datasets in a lakehouse."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def get(self, dataset: str) -> Watermark | None:
        content = self._record(dataset).read()
        return Watermark(**content) if content else None

    def store(self, dataset: str, watermark: Watermark | None) -> None:
        """Update a dataset's watermark, if one is given. Call this only after the rows it covers are committed."""
        if watermark not in (None, self.get(dataset)):
            self._record(dataset).write(asdict(watermark))

    def _record(self, dataset: str) -> JsonRecordFile:
        return JsonRecordFile(self._folder / f"{dataset}.json")
