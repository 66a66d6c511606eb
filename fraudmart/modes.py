"""The two processing modes for the fraud rules and the terminal history."""

from enum import Enum


class Mode(str, Enum):
    """The processing mode of a job.

    ``CORRECTED`` evaluates each transaction against the data valid at transaction time, and reports it once.
    ``PARITY`` is the cumulative mode: it compares expiry dates with a cutoff, pins each terminal
    to its first-seen values and reports the full history every day. It exists so that the two
    reports can be reconciled before a bank switches over.
    """

    CORRECTED = "corrected"
    PARITY = "parity"
