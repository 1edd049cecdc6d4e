"""Late-arriving diary revisions: corrections, new respondents and withdrawals."""
