"""DataFrame -> DataFrame building blocks for keyed monthly series.

* ``windows``    -- rolling mean, sd, sum, z-score and ``rolling_apply``; lag and
  relative change; running and whole-series statistics.  Key and order columns
  are arguments, so they work on any keyed series.
* ``detect``     -- the detector stages: start filter, level statistics, pressure
  index, erpi statistics and trigger, candidates, cooldown (candidate-based and
  accepted-crisis variants), markers, the start-up detector.
* ``geography``  -- code exclusion, the area join, month-start dates, display
  years and country filters.
"""
