"""Codes, names and thresholds of the document-intake domain.

Every operator takes these as parameters; the values here are only the
defaults a production run uses.  Times are zoneless (``timestamp_ntz``) and
no operator reads the clock: the run time is always the ``as_of`` argument.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The run time the reports and monitors use unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2024, 3, 15, 12, 0, 0)

# Batch status codes.
BATCH_STATUS_FINISHED = 6

# Form status codes: terminal (accepted, rejected, deleted), invalid, held.
TERMINAL_FORM_STATUSES = (8, 10, 12)
INVALID_FORM_STATUSES = (3, 4, 13, 14, 15)
HELD_FORM_STATUS = 17
ACCEPTED_FORM_STATUS = 8

# Form event types: identification, QA started, counted QA actions.
EVENT_IDENTIFIED = 3
EVENT_QA_STARTED = 4
EVENT_QA_ACTIONS = (5, 8, 19)

# Batch event type: batch stored.
BATCH_EVENT_STORED = 6

# Accounts whose stored-batch events the storage report counts.
STORAGE_ACCOUNTS = (130, 1551, 1951, 127, 128, 88, 991, 126, 269, 1034)

# Scanners of each site.
CARDIFF_SCANNERS = ("scan_sim_1", "scan_sim_2", "scan_sim_3")
BELFAST_SCANNERS = ("scan_ni",)
SCOTLAND_SCANNERS = ("scan_scot",)
SITE_SCANNERS = CARDIFF_SCANNERS + BELFAST_SCANNERS + SCOTLAND_SCANNERS

# Batch folder name prefixes: England and Wales, Scotland, Northern Ireland.
BATCH_PREFIXES = ("ENW_", "SC_", "NI_")
# The health check's looser patterns: 'SC' needs no underscore there.
HEALTH_PREFIXES = ("ENW_", "SC", "NI_")
# Batch-name prefixes the status snapshot leaves out (electronic, Scottish,
# Northern Irish), each followed by at least two more characters.
SNAPSHOT_EXCLUDED_PREFIXES = ("EFS", "SC", "NI")

# Stage folders (areas of the file inventory).
PRE_OCR = "Batches_PRE_OCR"
HOTFOLDER = "Batches_HOTFOLDER"
HOTFOLDER2 = "Batches_HOTFOLDER2"
POST_OCR = "Batches_POST_OCR"
DATA = "Batches_DATA"
PROCESSING_FAILED = "Batches_PROCESSING_FAILED"
PRE_OCR_BACKUP = "Batches_PRE_OCR_BACKUP"
POST_OCR_BACKUP = "Batches_POST_OCR_BACKUP"
DATA_BACKUP = "Batches_DATA_BACKUP"
RESCAN = "Batches_RESCAN"
HEADERS = "Batches_HEADERS"
RELEASE = "Release"
IMAGE_STORE = "image_store"
REVIEW_IMAGES = "review_images"

OCR_QUEUES = (HOTFOLDER, HOTFOLDER2)
PROCESSING_STAGES = (PRE_OCR, HOTFOLDER, HOTFOLDER2, POST_OCR, DATA, PROCESSING_FAILED)
UNPROCESSED_AREAS = (DATA, PRE_OCR, POST_OCR, PROCESSING_FAILED)
BACKUP_AREAS = (DATA_BACKUP, PRE_OCR_BACKUP, POST_OCR_BACKUP)
LOADER_AREAS = (DATA, POST_OCR)

# Marker and manifest file names.
SCANNED_MARKER = "batch.scanned"
PROCESSED_MARKER = "batch.processed"
FAILED_MARKER = "batch.failed"
PAGE_MANIFEST = "docinfo.txt"

# Document folder kinds, from the second '_' field of the folder name.
ENVELOPE_TAG = "ENVELOPE"
LETTER_TAG = "COVLETT"

# Monitor thresholds.
STALE_DAYS = 30
HUNG_MINUTES = 120
BACKLOG_LIMIT = 50
QUEUE_LIMIT = 25

# Retention.
PURGE_DAYS = 30
HEADER_DAYS = 28
BACKUP_DAYS = 28
RESCAN_DAYS = 15
SNAPSHOT_KEEP = 50

# Entity lock types.
LOCK_LETTER = 1
LOCK_FORM = 2


@dataclass(frozen=True)
class RoutingFlags:
    """Switches of the scan-file routing run.

    bypass_ocr sends every document past OCR; balance picks the shallower OCR
    queue; batch_bypass sends a whole batch past OCR when one document has more
    than page_limit pages; doc_bypass sends a form past OCR when one of its
    '.tif' images is larger than size_limit bytes.
    """

    bypass_ocr: bool = False
    balance: bool = True
    batch_bypass: bool = False
    page_limit: int = 150
    doc_bypass: bool = True
    size_limit: int = 8_500_000


@dataclass(frozen=True)
class RetentionRule:
    """One age rule: directories or files of an area, by name pattern."""

    area: str
    name_regex: str
    dirs_only: bool
    days: int
    rule: str = "backup"


def backup_rules(days: int = BACKUP_DAYS, rescan_days: int = RESCAN_DAYS) -> tuple[RetentionRule, ...]:
    """Backup and rescan folders named like batches, with their ages in days."""
    batch_dirs = "^(ENW_|SC_|NI_)"
    return tuple(RetentionRule(a, batch_dirs, True, days) for a in BACKUP_AREAS) + (
        RetentionRule(RESCAN, batch_dirs, True, rescan_days),
    )


@dataclass(frozen=True)
class Defaults:
    """All defaults in one object, for callers that pass settings around."""

    as_of: dt.datetime = DEFAULT_AS_OF
    routing: RoutingFlags = field(default_factory=RoutingFlags)
