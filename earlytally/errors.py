"""Errors that stop a job before it writes anything."""


class SchemaError(ValueError):
    """A source is missing a declared column or has a column type mismatch."""


class NoElectionError(ValueError):
    """The ledger contains no elections."""


class MissingSettingsError(ValueError):
    """An election is missing settings that a job requires."""
