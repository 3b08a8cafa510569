"""Exceptions that jobs raise for expected failure conditions."""


class TillcastError(Exception):
    """Base class for all tillcast errors."""


class DataContractError(TillcastError):
    """Raised when data violates a contract that downstream steps depend on."""


class LeakageError(TillcastError):
    """Raised when data from a later period leaks into an earlier one."""


class MissingResultsError(TillcastError):
    """Raised when no run has produced the requested results."""


class SettingsError(TillcastError):
    """Raised when a setting is unknown, missing or out of range."""
