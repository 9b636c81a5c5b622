"""Taxi operators that build tracks, segments, shifts and rides from GPS pings and map them to a grid."""
