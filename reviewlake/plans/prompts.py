"""LLM prompt templates, sampling settings and chat request builders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, lit, when

from reviewlake.functions.templates import (
    build_chat_request,
    build_chat_message,
    render_template,
)

# Prompt templates. Whitespace is part of the model input, so it is written out explicitly.
SYSTEM_PROMPT = "You are an AI assistant"
SPECS_TEMPLATE = (
    "Price: {car_msrp}, Car Type: {car_type}, Color: {car_color}, Number of Seats: {car_seats}, "
    "Fuel Type: {car_fuel_type}, Miles-per-gallon: {car_mpg}, Drive Train Type: {car_drive_train_type}, "
    "Towing Capacity: {car_towing_capacity}, Reviews: {car_review}"
)
DESCRIPTION_TEMPLATE = (
    "Given a car's specifications, write a short description of the car's benefits, advantages, "
    "and the personas that would particularly love this type of car.\n"
    "        \n"
    f"Specifications: {SPECS_TEMPLATE}\n"
)
RECOMMENDATION_TEMPLATE = (
    "Given a buyer's preferences, write a short description of what the best car is for them to purchase:\n"
    "                 \n"
    "                     Buyer's Preferences: {preference}\n"
    "                     Car Descriptions: {descriptions}\n"
    "                  "
)
NO_RETRIEVAL_TEMPLATE = "Recommend a car by name for a buyer with these preferences, and say briefly why: {preference}"

# Sampling settings for description and recommendation requests.
DESCRIPTION_SETTINGS = {"temperature": 0.1, "max_tokens": 256, "n": 1}
RECOMMENDATION_SETTINGS = {"max_tokens": 128}

PARAGRAPH_BREAK = "\n\n"


def description_request(df: DataFrame, template: str = DESCRIPTION_TEMPLATE) -> Column:
    """Build the chat request that generates a description from each row's car specifications and review."""
    messages = array(
        build_chat_message("system", lit(SYSTEM_PROMPT)),
        build_chat_message("user", render_template(template, df)),
    )
    return build_chat_request(messages, **DESCRIPTION_SETTINGS)


def searchable_description(df: DataFrame, response_col: str) -> Column:
    """Prepend the specifications to the model response so both are searchable. Return null if the response is null."""
    return concat(
        render_template(SPECS_TEMPLATE, df), lit(PARAGRAPH_BREAK), response_col
    )


def recommendation_request(preference: Column, descriptions: Column) -> Column:
    """Build the chat request for a car recommendation, using the no-retrieval prompt when `descriptions` is null."""
    values = {"preference": preference, "descriptions": descriptions}
    baseline_prompt = render_template(NO_RETRIEVAL_TEMPLATE, values)
    rag_prompt = render_template(RECOMMENDATION_TEMPLATE, values)
    prompt = when(descriptions.isNull(), baseline_prompt).otherwise(rag_prompt)
    return build_chat_request(
        array(build_chat_message("user", prompt)), **RECOMMENDATION_SETTINGS
    )
