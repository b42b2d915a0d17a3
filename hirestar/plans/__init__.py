"""The job-postings warehouse: load, views, reports and analytics."""
