"""Claims on the attempts of a loop, so that runs at the same time stay apart.

A run owns an attempt while it holds the newest claim file in the attempt's
folder. Only one driver can create a given file. The owner writes to it again
every ``RENEW`` seconds. A claim is free once its owner has released it, its
process on this machine is gone, or it was not renewed for ``STALE`` seconds;
the next run then takes over with the next higher file. An owner that finds such
a file has been taken for dead and stops. The drivers' clocks must agree within
about a minute.
"""

from __future__ import annotations

import json
import os
import socket
import threading
import time
import uuid

from pyspark.sql import SparkSession

from graphloom.files import folder_names, modified_at, read_small, write_small

RENEW = 20
STALE = 180
_FREE = "free"
_held: set[str] = set()


class ClaimLost(RuntimeError):
    """Another run has taken over this run's attempt."""


def _alive(pid: int) -> bool:
    try:
        os.kill(pid, 0)  # signal 0 only asks whether the process exists
    except ProcessLookupError:
        return False
    except PermissionError:
        pass
    return True


def _is_free(spark: SparkSession, path: str) -> bool:
    text = read_small(spark, path)
    if text == _FREE:
        return True
    try:
        owner = json.loads(text or "")
    except ValueError:  # being written at this moment, or by a driver that died doing so
        owner = {}
    if owner.get("host") == socket.gethostname():
        if owner["pid"] == os.getpid():
            return owner["token"] not in _held
        if not _alive(owner["pid"]):
            return True
    return time.time() - modified_at(spark, path) > STALE


class Claim:
    """A held claim; see :func:`take`."""

    def __init__(self, spark: SparkSession, folder: str, turn: int, text: str):
        self.spark, self.folder, self.turn, self.text = spark, folder, turn, text
        self.token = json.loads(text)["token"]
        self._done = threading.Event()
        threading.Thread(target=self._renew, daemon=True).start()

    def _renew(self) -> None:
        while not self._done.wait(RENEW):
            try:
                if self.is_newest():
                    write_small(self.spark, f"{self.folder}/{self.turn}", self.text)
            except Exception:
                continue  # the file system may answer again before the claim is stale

    def is_newest(self) -> bool:
        return self.turn == max(int(n) for n in folder_names(self.spark, self.folder))

    def check(self) -> None:
        """Raise when another run has taken over."""
        if not self.is_newest():
            raise ClaimLost(f"another run has taken over {self.folder}")

    def release(self) -> None:
        """Let the next run take over at once."""
        self._done.set()
        _held.discard(self.token)
        write_small(self.spark, f"{self.folder}/{self.turn}", _FREE)


def take(spark: SparkSession, folder: str) -> Claim | None:
    """Claim the attempt whose claim files are in ``folder``, or None when
    another run holds it."""
    newest = max((int(n) for n in folder_names(spark, folder)), default=-1)
    if newest >= 0 and not _is_free(spark, f"{folder}/{newest}"):
        return None
    token = uuid.uuid4().hex
    text = json.dumps({"host": socket.gethostname(), "pid": os.getpid(), "token": token})
    _held.add(token)
    if write_small(spark, f"{folder}/{newest + 1}", text, replace=False):
        return Claim(spark, folder, newest + 1, text)
    _held.discard(token)
    return None
