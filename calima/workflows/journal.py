"""A persistent journal of completed job steps, so that a restart can skip them."""

import logging
import uuid
from collections.abc import Callable

from calima.sources.folders import Location

logger = logging.getLogger(__name__)

_FINGERPRINT_FILE = "_input"


class Journal:
    """Resumes the latest attempt in ``folder`` if its ``fingerprint`` matches, otherwise starts a new one.

    An attempt that has completed ``closing_step`` is never resumed.
    """

    def __init__(
        self,
        folder: Location,
        fingerprint: str,
        resume: bool = True,
        closing_step: str | None = None,
    ):
        attempts = folder.names()
        is_complete = (
            attempts
            and closing_step
            and (folder / attempts[-1] / closing_step).exists()
        )
        if (
            resume
            and attempts
            and not is_complete
            and _read_fingerprint(folder / attempts[-1]) == fingerprint
        ):
            self.attempt_id = attempts[-1]
        else:
            attempt_number = int(attempts[-1].split("_")[0]) + 1 if attempts else 1
            self.attempt_id = f"{attempt_number:010}_{uuid.uuid4().hex}"
            (folder / self.attempt_id).add_file(_FINGERPRINT_FILE, fingerprint)
        self._attempt = folder / self.attempt_id

    def note(self, key: str, value: str) -> str:
        """Store ``value`` under ``key`` unless this attempt has already set it, and return the stored value."""
        if not (self._attempt / key).exists():
            self._attempt.add_file(key, value)
        return (self._attempt / key).read_text()

    def once(self, name: str, step: Callable[[], object]) -> None:
        """Run ``step`` unless this attempt has already completed it."""
        if (self._attempt / name).exists():
            logger.info("step %s is already done", name)
            return
        step()
        self._attempt.add_file(name)
        logger.info("step %s is done", name)


def _read_fingerprint(attempt_dir: Location) -> str | None:
    return (
        (attempt_dir / _FINGERPRINT_FILE).read_text()
        if (attempt_dir / _FINGERPRINT_FILE).exists()
        else None
    )
