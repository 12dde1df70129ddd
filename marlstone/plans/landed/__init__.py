"""Jobs for ingesting raw text files into typed tables."""
