"""Models that note every call in a folder, so that tests can count calls made inside tasks."""

import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from reviewlake.models.standins import word_counts


class CallLog:
    """The prompts that a model was asked."""

    def __init__(self, folder: Path):
        self.folder = folder / f"calls-{uuid.uuid4().hex}"
        self.folder.mkdir()
        self._counted: set[Path] = set()

    def around(self, call: Callable[[str], Any]) -> Callable[[str], Any]:
        folder = self.folder

        def noted(prompt: str) -> Any:
            (folder / uuid.uuid4().hex).write_bytes(prompt.encode())
            return call(prompt)

        return noted

    def new_calls(self) -> Counter[str]:
        """Count the calls per prompt since this was last asked."""
        notes = set(self.folder.iterdir()) - self._counted
        self._counted |= notes
        return Counter(note.read_bytes().decode() for note in notes)


class RecordingEmbedder:
    """The word-count embedder, keeping the texts that it is given."""

    def __init__(self):
        self.__name__ = word_counts.__name__
        self._texts: list[str] = []

    def __call__(self, rows: DataFrame, text: str) -> DataFrame:
        self._texts += [row[text] for row in rows.collect()]
        return word_counts(rows, text)

    def new_texts(self) -> list[str]:
        """List the texts since this was last asked."""
        texts, self._texts = sorted(self._texts), []
        return texts
