"""Readers that turn raw tables and text into training matrices."""
