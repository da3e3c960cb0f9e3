"""Data sources and sinks: tables, directory trees and log directories."""
