"""Exceptions with stable error codes, so that no file content or message text leaks into logs."""


class LedgerError(RuntimeError):
    """Raised when a job is rejected or does not finish cleanly; ``code`` identifies the cause."""

    def __init__(self, code: str, detail: str = "") -> None:
        super().__init__(f"{code}: {detail}" if detail else code)
        self.code = code
