"""A paginated manifest log in which the cost of finding the latest is independent of log size."""

import json
from uuid import uuid4

from daybook.sources.files import HadoopFileSystem

PAGE_MANIFESTS = 32


class ManifestLog:
    """A log of JSON manifests, each superseding the manifests in its ``seen`` list.

    Manifests are stored in numbered pages, and only the last two pages are ever listed. File names
    are unique, so writers need no locks. Concurrent writes leave several manifests for readers to
    merge.
    """

    def __init__(self, files: HadoopFileSystem, log_dir: str) -> None:
        self._files = files
        self._folder = log_dir
        self._known_page = 0

    def latest(self) -> tuple[list[dict], list[str]]:
        """Return the manifests not yet superseded, and the ``seen`` paths for the next commit."""
        page = self._last_page()
        seen = [
            path
            for page_num in {max(page - 1, 0), page}
            for path in self._listed(page_num)
        ]
        pending, manifests = sorted(seen, key=_parse_sequence), []
        while pending:
            manifests.append(
                json.loads(self._files.read_text(f"{self._folder}/{pending.pop()}"))
            )
            pending = [
                path for path in pending if path not in manifests[-1].get("seen", ())
            ]
        return manifests, seen

    def add(self, manifest: dict, seen: list[str]) -> bool:
        """Publish a manifest.

        Return False if a concurrent writer started a new page, as the manifest may then be missed.
        """
        page = self._last_page()
        page += len(self._listed(page)) >= PAGE_MANIFESTS
        path = f"{_page_prefix(page)}{next_sequence(seen):010d}-{uuid4().hex}.json"
        self._files.publish_text(
            f"{self._folder}/{path}", json.dumps(manifest | {"seen": seen})
        )
        return self._last_page() == page

    def _listed(self, page: int) -> list[str]:
        names = self._files.names(f"{self._folder}/{_page_prefix(page)}")
        return [_page_prefix(page) + name for name in names if name.endswith(".json")]

    def _last_page(self) -> int:
        page, stride = self._known_page, 1
        while stride:
            if self._files.exists(f"{self._folder}/{_page_prefix(page + stride)}"):
                page, stride = page + stride, 2 * stride
            else:
                stride //= 2
        self._known_page = page
        return page


def next_sequence(seen: list[str]) -> int:
    """Return the next sequence number after the highest among the given manifest paths."""
    return max(map(_parse_sequence, seen), default=-1) + 1


def _parse_sequence(path: str) -> int:
    return int(path.rpartition("/")[2][:10])


def _page_prefix(page: int) -> str:
    return f"pages/{page}/" if page else ""
