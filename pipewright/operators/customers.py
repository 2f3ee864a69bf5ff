"""Where customers come from, and which new leads belong to one already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.functions import exact
from pipewright.functions.labels import is_closed_stage, is_won
from pipewright.functions.text import trim_space
from pipewright.operators.common import distinct_accounts, distinct_deals
from pipewright.operators.leads import first_landed


def company_key(name: Column) -> Column:
    """Company name without outer white space and case; NULL when nothing is left."""
    return F.nullif(F.lower(trim_space(name)), F.lit(""))


def existing_customer_leads(events: DataFrame, accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """New contacts whose company is a customer, with the customer account of the highest won ARR.

    Customers are reduced to one row per company name before the leads meet
    them, so a common name never multiplies rows.
    """
    won = distinct_deals(deals.where(is_won(F.col("deal_stage"))), "account_id", "arr_value") \
        .groupBy(F.col("account_id").alias("lead_id")).agg(F.coalesce(F.sum("arr_value"), F.lit(0)).cast("decimal(22,2)").alias("won_arr"))
    best = F.max(F.struct("won_arr", (-F.col("lead_id")).alias("order"))).alias("best")
    companies = distinct_accounts(accounts, "company_name").join(won, "lead_id") \
        .groupBy(company_key(F.col("company_name")).alias("company")).agg(F.count_distinct("lead_id").alias("customers"), best) \
        .where("company IS NOT NULL")
    leads = first_landed(events).select(F.col("id").alias("contact_id"), company_key(F.col("properties.company")).alias("company"))
    return leads.join(companies, "company").select(
        "contact_id", "customers", (-F.col("best.order")).alias("lead_id"), F.col("best.won_arr").alias("won_arr"))


def win_rate_by_lead_source(deals: DataFrame, links: DataFrame, contacts: DataFrame) -> DataFrame:
    """Win rate and won ARR per CRM source of the account's first linked contact.

    Deals are counted per account first, so each counts once and a large
    account is one row in the joins.
    """
    stage = F.col("deal_stage")
    per_account = distinct_deals(deals, "account_id", "deal_stage", "arr_value").groupBy("account_id").agg(
        F.count_if(is_closed_stage(stage)).alias("closed_deals"), F.count_if(is_won(stage)).alias("won"),
        F.sum(F.when(is_won(stage), F.col("arr_value"))).alias("won_arr"))
    first = links.groupBy(F.col("lead_id").alias("account_id")).agg(F.min(F.struct("linked_at", "contact_id")).alias("link")) \
        .select("account_id", F.col("link.contact_id").alias("id"))
    sources = contacts.select("id", F.col("properties.hs_object_source").alias("lead_source"))
    sums = per_account.join(first.join(sources, "id"), "account_id", "left").groupBy("lead_source").agg(
        F.sum("closed_deals").alias("closed_deals"), F.sum("won").alias("won"), F.sum("won_arr").cast("decimal(22,2)").alias("won_arr"))
    return sums.select("lead_source", "closed_deals", "won",
                       exact.percent(F.col("won"), F.col("closed_deals")).alias("win_rate_pct"), "won_arr")
