"""ledgerlight: Spark jobs over the keyed event logs of a retail bank.

The library rebuilds four stream pipelines as Spark DataFrame jobs, each in a
batch form and a Structured Streaming form:

* payment metrics: per account, the number of instant payments and the
  customer and payment time of the last one to arrive;
* customer view: each customer's latest profile joined with every account
  event recorded under the customer's key;
* cards: one card per new current account, its order to the card issuer, and
  its status as the issuer's replies arrive;
* retries: technical-error replies turned into retry orders, de-duplicated and
  re-sent on a shared 30-second tick.

Every log row carries an envelope: ``seq`` (arrival position, the only order
that counts), ``rec_key`` (the record key) and ``rec_ts`` (arrival time).

Jobs are plain functions ``(spark, log_dir) -> DataFrame`` in ``plans``;
``python -m ledgerlight`` runs them from the command line.
"""

__all__ = ["schemas", "session"]
