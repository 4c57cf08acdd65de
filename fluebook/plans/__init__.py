"""Warehouse models as DataFrame plans: staging, marts, reports and audits."""
