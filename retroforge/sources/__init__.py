"""Readers and writers for corpus tables, route trees and stock lists."""
