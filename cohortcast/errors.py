"""Exceptions raised for expected job failures."""


class CohortcastError(Exception):
    """Base class for errors with a user-facing message."""


class DataCheckError(CohortcastError):
    """The data failed a validation check that downstream steps depend on."""


class MissingInputError(CohortcastError):
    """A source file, saved table or saved model is missing or only partially written."""
