"""WARC web archive utilities and replica integrity audits."""
