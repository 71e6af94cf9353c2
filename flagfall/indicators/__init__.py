"""Monthly indicators for the public report and their supporting metrics."""
