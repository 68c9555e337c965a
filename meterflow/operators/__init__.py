"""DataFrame-to-DataFrame operators, grouped by subject.

``curves``     load-curve export validation, preparation and checks
``readings``   the narrow reading feed
``customers``  customer master and meter links
``trend``      daily means, changes and jump flags
``flows``      packet-capture endpoint pairs
``usage``      consumption figures from canonical curves
``occupancy``  moves, vacancy and typical customers
``moves``      lasting changes of usage level against registrations
``seasonal``   usage against the same weekday around it, and what drives it
``tariff``     cheapest daily plans under a time-of-use tariff
``typical``    real customers whose load shape stands for others
``quantiles``  exact grouped medians in bounded memory
``clustering`` K-means with stable cluster numbering
``regression`` boosted regression trees and usage forecasts
"""
