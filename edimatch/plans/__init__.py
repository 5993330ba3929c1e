"""The reconciliation model: staging, matching, marts, KPIs and data tests."""
