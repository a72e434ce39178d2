"""The ten business reports, and the jobs that publish them for dashboards."""
